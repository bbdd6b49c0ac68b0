"""Activation events against a brute-force state machine on random short
histories built here (made-up users, projects and transitions)."""

from __future__ import annotations

import datetime as dt
import random

from crewlens.plans.activation import (ACCOUNT_LOG_STATUSES, PROJECT_LOG_STATUSES,
                                       activation_events, daily_ready_balance)

ACCOUNT = ["ACTIVE", "EXPRESS_ACTIVE", "SUSPENDED", "TERMINATED", "ON_HOLD", "UNKNOWN", None]
PROJECT = ["ACTIVE", "REVOKED", "REJECTED", "QUALIFYING", "ACTIVE ", None]


def _histories(rng):
    base = dt.datetime(2024, 1, 1)
    sc, ac, ms = [], [], []
    sid = aid = mid = 0
    for user in range(1, 9):
        for _ in range(rng.randint(0, 6)):
            sid += 1
            sc.append((sid, user, rng.choice(ACCOUNT), base + dt.timedelta(days=rng.randint(0, 40))))
        for project in (1, 2):
            for _ in range(rng.randint(0, 5)):
                aid += 1
                ac.append((aid, user, project, rng.choice(PROJECT),
                           base + dt.timedelta(days=rng.randint(0, 40))))
            mid += 1
            ms.append((mid, user, project, rng.choice([10, 20, None]),
                       base - dt.timedelta(days=rng.randint(1, 9))))
    return sc, ac, ms


def _brute(sc, ac, ms):
    events = set()
    activated = {(u, p) for _, u, p, s, _ in ac if s == "ACTIVE"}
    locale = {}
    for mid, u, p, loc, created in sorted(ms, key=lambda m: (m[4], m[0])):
        locale[(u, p)] = loc
    keys = {(u, p) for _, u, p, s, _ in ac if s in PROJECT_LOG_STATUSES}
    keys |= {(u, p) for (u, p) in activated}
    for u, p in keys:
        timeline = [(t, 1, i, s, None, s == "ACTIVE") for i, uu, pp, s, t in ac
                    if uu == u and pp == p and s in PROJECT_LOG_STATUSES]
        if (u, p) in activated:
            timeline += [(t, 0, i, s, s in ("ACTIVE", "EXPRESS_ACTIVE"), None)
                         for i, uu, s, t in sc if uu == u and s in ACCOUNT_LOG_STATUSES]
        acct = proj = None
        was = False
        for t, rank, i, s, a_on, p_on in sorted(timeline, key=lambda r: (r[0], r[1], r[2])):
            acct = a_on if a_on is not None else acct
            proj = p_on if p_on is not None else proj
            ready = bool(acct) and bool(proj)
            if ready != was:
                action = ("rtc" if ready else "user_revoked" if rank == 0
                          else "project_revoked" if s == "REVOKED" else "project_rejected")
                events.add((u, p, locale.get((u, p)), t, action, s, i))
            was = ready
    return events


def test_activation_events_match_state_machine(spark):
    for seed in range(4):
        sc, ac, ms = _histories(random.Random(seed))
        sdf = spark.createDataFrame(sc, "id bigint, user_id bigint, type string, date_created timestamp_ntz")
        adf = spark.createDataFrame(ac, "id bigint, user_id bigint, project_id bigint, status string, "
                                        "date_created timestamp_ntz")
        mdf = spark.createDataFrame(ms, "id bigint, user_id bigint, project_id bigint, locale_id bigint, "
                                        "date_created timestamp_ntz")
        got = {tuple(r) for r in activation_events(sdf, adf, mdf).collect()}
        assert got == _brute(sc, ac, ms), seed


def test_daily_balance_running_total(spark):
    d = dt.datetime
    ev = spark.createDataFrame(
        [(1, 1, 10, d(2024, 1, 1), "rtc"), (2, 1, 10, d(2024, 1, 1), "rtc"),
         (1, 1, 10, d(2024, 1, 3), "user_revoked"), (3, 1, None, d(2024, 1, 2), "rtc")],
        "user_id bigint, project_id bigint, locale_id bigint, event_at timestamp_ntz, action string")
    got = {(r["locale_id"], r["day"]): (r["gains"], r["losses"], r["net"], r["ready_total"])
           for r in daily_ready_balance(ev).collect()}
    assert got == {(10, dt.date(2024, 1, 1)): (2, 0, 2, 2), (10, dt.date(2024, 1, 3)): (0, 1, -1, 1),
                   (None, dt.date(2024, 1, 2)): (1, 0, 1, 1)}
