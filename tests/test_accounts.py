"""Linked accounts against a comparison of all pairs; made-up rows stand beside the test tables."""

from __future__ import annotations

import os

import pytest

from crewlens.plans.accounts import erase_contributors, linked_accounts
from crewlens.sources.loads import TableSet
from crewlens.sources.tables import Tables
from tests.test_operators import _edits


def _linked(rows):
    """Pairs by comparing every two names."""
    names = []
    for user, email in rows:
        name = (email or "").strip(" ").lower().rpartition("@")[0]
        if len(name) >= 8:
            names.append((user, name))
    return sorted((min(a, b), max(a, b), _edits(x, y)) for i, (a, x) in enumerate(names) for b, y in names[i + 1:]
                  if a != b and abs(len(x) - len(y)) <= 2 and _edits(x, y) <= 2)


def test_linked_accounts_match_brute_force(spark):
    rows = [(1, "Anna.Maria@a.com"), (2, " anna.maria@b.org "), (3, "anna.mraia@a.com"), (4, "anna.marai1@a.com"),
            (5, "ánna.maria@a"), (6, "short@a.com"), (7, "shorts@a.com"), (8, None), (9, "no-at-sign-here"), (10, "anna.maria@x@y"),
            (11, "@"), (12, "anna.maria.with.a.long.tail@a"), (13, "anna.maria.with.a.long.tial2@a"), (14, "anna.maria@a.com")]
    found = linked_accounts(spark.createDataFrame(rows, "id bigint, email string"))
    assert sorted(map(tuple, found.collect())) == _linked(rows)
    assert (1, 2, 0) in _linked(rows) and (1, 3, 2) in _linked(rows) and (1, 5, 1) in _linked(rows)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_linked_accounts_of_the_test_tables(spark, data_root, dataset):
    contributors = Tables(spark, os.path.join(data_root, dataset)).contributors
    rows = [tuple(r) for r in contributors.select("id", "email").collect()]
    assert sorted(map(tuple, linked_accounts(contributors).collect())) == _linked(rows)


def test_erased_people_leave_no_personal_data(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    people = t.activity_log.where("user_id is not null").select("user_id").distinct().orderBy("user_id").limit(3)
    gone = {r[0] for r in people.collect()}
    target = TableSet(spark, str(tmp_path / "erased"))
    report = {r["table_name"]: r for r in erase_contributors(target, t, people).collect()}
    contributors = {r["id"]: r for r in target.read("contributors").collect()}
    assert len(contributors) == t.contributors.count() == report["contributors"]["rows_after"]
    assert all(contributors[k]["email"] is contributors[k]["first_name"] is contributors[k]["last_name"] is None
               for k in gone & set(contributors))
    assert report["activity_log"]["rows_erased"] > 0
    for name in ("activity_log", "ip_quality"):
        assert target.read(name).columns == t[name].columns
        assert not gone & {r[0] for r in target.read(name).select("user_id").distinct().collect()}
