"""Split settlements: the two-sum search against brute force over every pair."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from decimal import Decimal

from tallyline import jobs
from tallyline.plans.holders import holder_current_mapping, retailer_agents
from tallyline.sources.tables import Tables


def test_pairs_match_brute_force(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    t = Tables(spark, tables)
    credited = jobs.run_credited_transfers(spark, tables).collect()
    agents = {r["retailer_id"]: r["aggent_id"] for r in retailer_agents(holder_current_mapping(t.holders)).collect()}
    settlements = {(r["rrn_num"], r["aggent_id"], r["amount"], r["value_date"]) for r in t.settlements.collect()}
    transfers = [
        (agents[c["client_id"]], c["request_id"], c["transfer_no"], c["business_date"], c["amount"])
        for c in credited if c["client_id"] in agents and c["amount"] is not None
    ]
    settled = {(s[1], s[0], s[2]) for s in settlements}
    unsettled = [x for x in transfers if (x[0], x[2], x[4]) not in settled]
    singles = {(x[0], x[2], x[4]) for x in transfers}
    want = {}
    for rrn, agent, amount, vdate in settlements:
        if (agent, rrn, amount) in singles:
            continue
        lo = vdate - dt.timedelta(days=1)
        cands = sorted((x for x in unsettled if x[0] == agent and lo <= x[3] <= vdate), key=lambda x: x[1])
        pairs = [(a[1], b[1]) for a, b in itertools.combinations(cands, 2)
                 if a[4] + b[4] == amount]
        pairs = [tuple(sorted(p)) for p in pairs]
        want[(rrn, agent, amount, vdate)] = (min(pairs) if pairs else None, len(pairs))
    got = {
        (r["rrn_num"], r["aggent_id"], r["amount"], r["value_date"]):
        ((r["first_request_id"], r["second_request_id"]) if r["status"] == "pair" else None, r["pairs"])
        for r in jobs.run_split_credit_matching(spark, tables).collect()
    }
    assert got == want
    assert all(isinstance(k[2], Decimal) for k in got)
