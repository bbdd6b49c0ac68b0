"""Connected components against union-find; the risk model's held-out quality."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from crewlens.operators.graph import connected_components
from crewlens.plans import risk
from crewlens.sources.tables import Tables


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for e, a in pairs:
        find(e)
        by_attr.setdefault(a, []).append(e)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for e in parent:
        comps.setdefault(find(e), []).append(e)
    return {e: min(ms) for ms in comps.values() for e in ms}


@pytest.mark.parametrize("part", [7, 1000])
def test_components_match_union_find(spark, monkeypatch, part):
    monkeypatch.setattr("crewlens.operators.graph.PART", part)
    rng = random.Random(5)
    pairs = [(rng.randint(1, 120), f"ip{rng.randint(1, 90)}") for _ in range(150)]
    pairs += [(i, f"chain{i}") for i in range(200, 230)] + [(i + 1, f"chain{i}") for i in range(200, 230)]
    pairs += [(i, "office") for i in range(100, 160)]
    df = spark.createDataFrame(pairs, "user_id bigint, ip string")
    got = {r["user_id"]: r["component_id"] for r in
           connected_components(spark, df, "user_id", "ip").collect()}
    assert got == _union_find(pairs)


def test_fraud_rings_skip_busy_ips_and_keep_singletons(spark):
    d = dt.datetime(2024, 1, 1)
    rows = [(i, u, "LOGIN", "SUCCESS", ip, d) for i, (u, ip) in enumerate(
        [(1, "a"), (2, "a"), (3, "b"), (4, "busy"), (5, "busy"), (6, "busy"), (7, None), (None, "a")])]
    activity = spark.createDataFrame(rows, "id bigint, user_id bigint, type string, "
                                           "login_result string, ip_address string, "
                                           "date_created timestamp_ntz")
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in
           risk.fraud_ring_components(spark, activity, max_users_per_ip=2).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_risk_model_ranks_held_out_contributors(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    scored = risk.malicious_risk_model_job(spark, tables_dir).cache()
    contributors = Tables(spark, tables_dir).contributors
    assert scored.count() == contributors.count()
    assert scored.where("risk IS NULL OR risk < 0 OR risk > 1").count() == 0
    assert risk.holdout_auc(scored, contributors) >= 0.75
