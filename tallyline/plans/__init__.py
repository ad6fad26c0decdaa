"""The reconciliation reports and jobs, one module per subject."""
