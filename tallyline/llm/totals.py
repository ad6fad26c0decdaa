"""Sums of arrays over all rows of a table, for statistics whose size doesn't grow with it."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Rows in which the tasks' sums are added up before the last ones are.
SLOTS = 8


def _added(parts: list[str]) -> np.ndarray | int:
    return sum(np.array(json.loads(p), object) for p in parts)


def array_totals(rows: DataFrame, figures: Callable[[pa.RecordBatch], np.ndarray]) -> list:
    """The sum of ``figures(batch)``, equally long arrays, over all batches; empty without rows.

    Each task sends one row. Whole numbers are summed exactly, also beyond 64 bits.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(figures(batch).astype(object) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            slot = TaskContext.get().partitionId() % SLOTS
            yield pa.record_batch([pa.array([slot], pa.int32()), pa.array([json.dumps(total.tolist())])], ["slot", "part"])

    def merge(table: pa.Table) -> pa.Table:
        part = json.dumps(_added(table.column("part").to_pylist()).tolist())
        return pa.table({"slot": table.column("slot")[:1], "part": [part]})

    parts = rows.mapInArrow(add, "slot int, part string").groupBy("slot").applyInArrow(merge, "slot int, part string")
    total = _added([r["part"] for r in parts.collect()])
    return total.tolist() if isinstance(total, np.ndarray) else []
