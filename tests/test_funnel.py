"""Funnel results stated by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt

from crewlens.plans import funnel

D = dt.datetime
MEMBERSHIPS = ("id bigint, user_id bigint, project_id bigint, locale_id bigint, status string, date_created timestamp_ntz, "
               "date_updated timestamp_ntz, application_date timestamp_ntz, screened_date timestamp_ntz, active_date timestamp_ntz")
START = D(2024, 3, 1)


def _tables(spark):
    memberships = [(n, n, 7, 1, status, START, START, None, None, None)
                   for n, status in enumerate(["ACTIVE", "REVOKED", "REGISTERED", "REVOKED", "REVOKED"], 1)]
    contributors = [(1, "ACTIVE", "US"), (2, "TERMINATED", "us"), (3, "ACTIVE", "DE"), (4, "TERMINATED", "DE"), (5, "ACTIVE", "DE")]
    access = [(1, 1, 7, "ACTIVE", D(2024, 4, 1)), (2, 2, 7, "ACTIVE", D(2024, 4, 2)), (3, 2, 7, "REVOKED", D(2024, 6, 2)),
              (4, 4, 7, "ACTIVE", D(2024, 4, 4))]
    status = [(1, 2, "ACTIVE", D(2024, 2, 1)), (2, 2, "TERMINATED", D(2024, 8, 1)), (3, 4, "TERMINATED", D(2024, 8, 1))]
    activity = [(1, 1, "LOGIN", "SUCCESS", D(2024, 12, 1)), (2, 1, "PROFILE_UPDATE", None, D(2024, 12, 22)),
                (3, 2, "LOGIN", "FAILURE", D(2024, 12, 30)), (4, None, "LOGIN", "FAILURE", D(2024, 12, 31))]
    return (spark.createDataFrame(memberships, MEMBERSHIPS),
            spark.createDataFrame(contributors, "id bigint, status string, country string"),
            spark.createDataFrame(access, "id bigint, user_id bigint, project_id bigint, status string, date_created timestamp_ntz"),
            spark.createDataFrame(status, "id bigint, user_id bigint, type string, date_created timestamp_ntz"),
            spark.createDataFrame(activity, "id bigint, user_id bigint, type string, login_result string, date_created timestamp_ntz"))


def test_inactivity_counts_every_kind_of_action(spark):
    memberships, contributors, access, _, activity = _tables(spark)
    lines = spark.createDataFrame([], "user_id bigint, project_id bigint, locale_id bigint, invoice_status string, "
                                      "requested_at timestamp_ntz")
    rows = funnel.contributor_lifecycle(memberships, contributors, access, activity, lines, D(2025, 1, 1)).collect()
    assert {r.user_id: (r.days_since_login, r.days_inactive) for r in rows} == {
        1: (31, 10), 2: (None, 2), 3: (None, None), 4: (None, None), 5: (None, None)}


def test_snapshot_keeps_memberships_that_were_once_ready(spark):
    rows = funnel.stage_snapshot(*_tables(spark)).collect()
    # The accounts of 2 and 4 are closed, but only that of 2 was ever active; 5 was never active on the project.
    assert {r.user_id: (r.ready_to_contribute, r.registered, r.ready_date) for r in rows} == {
        1: (1, 0, D(2024, 4, 1)), 2: (0, 0, D(2024, 4, 2)), 3: (0, 1, None)}
