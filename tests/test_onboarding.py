"""Onboarding jobs on small rows built here.  Process, quiz, target, opt-out
and attribute rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from crewlens.plans import onboarding

D = dt.datetime
PROJECTS = "id bigint, name string, type string, status string, customer_id bigint"


def _projects(spark):
    return spark.createDataFrame([(1, "Alpha", "RATING", "ENABLED", 10),
                                  (2, "Beta", "SURVEY", "DISABLED", 20)], PROJECTS)


def test_project_unsubscriptions(spark):
    unsubs = spark.createDataFrame(
        [(7, 1, "PROJECT_UPDATES", 1), (7, 1, "RECRUITMENT", 1), (8, 2, "PROJECT_UPDATES", 1),
         (9, 1, "PROJECT_UPDATES", 0), (9, None, "PROJECT_UPDATES", 1)],
        "user_id bigint, project_id bigint, type string, is_unsubscribed int")
    rows = [tuple(r) for r in onboarding.project_unsubscriptions(unsubs, _projects(spark)).collect()]
    assert rows == [(7, "1 - Alpha", "PROJECT_UPDATES")]


def test_user_attributes_merge_values(spark):
    values = spark.createDataFrame(
        [(1, 1, 100, "blue", None, None), (1, 1, 101, None, None, 1), (1, 1, 102, None, Decimal("3.50"), None),
         (1, 2, 100, "red", None, None), (2, 1, 100, "x", None, None), (1, 1, 103, "off", None, None)],
        "user_id bigint, project_id bigint, attribute_id bigint, string_value string, "
        "numeric_value decimal(10,2), boolean_value int")
    defs = spark.createDataFrame([(100, "color", 0), (101, "verified", 0), (102, "speed", 0),
                                  (103, "legacy", 1)], "id bigint, name string, is_disabled int")
    reachable = spark.createDataFrame([(1,)], "user_id bigint")
    got = {r["attribute"]: r["attribute_value"] for r in
           onboarding.user_attributes(reachable, values, defs, _projects(spark)).collect()}
    assert got == {"color": "blue", "verified": "True", "speed": "3.50"}


def test_hiring_targets(spark):
    targets = spark.createDataFrame(
        [(1, 1, 5, None, 3, "eng", "USA", "US", "HIGH", 4, D(2024, 1, 1)),
         (2, 1, 5, None, 3, "eng", "USA", "US", "HIGH", 6, D(2024, 1, 2)),
         (3, 1, 5, None, 3, "eng", "USA", "US", "LOW", 0, D(2024, 1, 3)),
         (4, 2, 5, None, 3, "eng", "USA", "US", "HIGH", 9, D(2024, 1, 4))],
        "id bigint, project_id bigint, locale_id bigint, to_locale_id bigint, owner_id bigint, "
        "locale_lang string, locale_country string, country string, priority string, target int, "
        "date_created timestamp_ntz")
    locales = spark.createDataFrame([(5, "English (US)", "us", "USA")],
                                    "id bigint, name string, country string, country_3 string")
    people = spark.createDataFrame([(3, "Ada ", "Lovelace")],
                                   "id bigint, first_name string, last_name string")
    totals = onboarding.hiring_target_totals(targets, _projects(spark), locales, people).collect()
    assert [(r["project_id"], r["country_2"], r["owner_name"], r["target"]) for r in totals] == [
        (1, "US", "Ada Lovelace", 10)]
    facts = onboarding.hiring_target_facts(targets, _projects(spark)).collect()
    assert len(facts) == 4 and {r["customer_id"] for r in facts} == {10, 20}


def _memberships(spark):
    return spark.createDataFrame(
        [(11, 1, 1, 5, "ACTIVE", D(2024, 1, 1), 501, 601),
         (12, 2, 1, 6, "QUALIFYING", D(2024, 1, 2), 502, 602)],
        "id bigint, user_id bigint, project_id bigint, locale_id bigint, status string, "
        "date_created timestamp_ntz, registration_process_id bigint, qualification_process_id bigint")


def test_registration_processes(spark):
    procs = spark.createDataFrame(
        [(501, 1, "REGISTRATION_PROJECT", "Reg", "COMPLETE", D(2024, 1, 1), D(2024, 1, 1, 0, 10)),
         (502, 2, "REGISTRATION_PROJECT", "Reg", "IN_PROGRESS", D(2024, 1, 2), D(2024, 1, 3))],
        "id bigint, user_id bigint, type string, name string, status string, "
        "date_created timestamp_ntz, date_updated timestamp_ntz")
    users = spark.createDataFrame([(1, "ACTIVE"), (2, "ACTIVE")], "id bigint, status string")
    lines = spark.createDataFrame(
        [(1, 1, 5, "PAID", D(2024, 2, 1)), (1, 9, 7, "PAID", D(2024, 3, 1)),
         (1, 9, 7, "REJECTED", D(2024, 4, 1))],
        "user_id bigint, project_id bigint, locale_id bigint, invoice_status string, "
        "requested_at timestamp_ntz")
    got = {r["id"]: r for r in onboarding.registration_processes(
        procs, _memberships(spark), users, lines, 1).collect()}
    assert got[501]["process_duration_seconds"] == 600 and got[501]["is_rtc"]
    assert got[501]["project_latest_paid_invoice"] == D(2024, 2, 1)
    assert got[501]["other_latest_paid_invoice"] == D(2024, 3, 1)
    assert got[502]["process_duration_seconds"] is None and not got[502]["is_rtc"]


STEPS = ("user_process_id bigint, process_id bigint, process_step_id bigint, step_id bigint, "
         "user_id bigint, type string, step_order int, step_status string, "
         "date_created timestamp_ntz, date_updated timestamp_ntz")


def test_registration_steps_durations_and_quiz(spark):
    steps = spark.createDataFrame(
        [(501, 1, 71, 1, 1, "REGISTRATION_PROJECT", 1, "COMPLETE", D(2024, 1, 1), D(2024, 1, 1, 0, 1)),
         (501, 1, 72, 2, 1, "REGISTRATION_PROJECT", 2, "COMPLETE", D(2024, 1, 1, 0, 2), D(2024, 1, 1, 0, 5)),
         (501, 1, 73, 3, 1, "REGISTRATION_PROJECT", 3, "OPEN", D(2024, 1, 1, 0, 6), D(2024, 1, 1, 0, 9))],
        STEPS)
    names = spark.createDataFrame([(1, "Profile"), (2, "Quiz"), (3, "Contract")],
                                  "step_id bigint, step_name string")
    attrs = spark.createDataFrame(
        [(72, 501, "Locale Quiz Mapping", '[{"quizId": "900"}]'), (73, 501, "Locale Quiz Mapping", "not json")],
        "process_step_id bigint, user_process_id bigint, name string, value string")
    attempts = spark.createDataFrame(
        [(900, 1, "FAIL", 40.0, D(2024, 1, 1, 0, 3)), (900, 1, "PASS", 90.0, D(2024, 1, 1, 0, 4))],
        "quiz_id bigint, user_id bigint, result string, score double, date_created timestamp_ntz")
    got = {r["process_step_id"]: r for r in onboarding.registration_steps(
        steps, names, attrs, _memberships(spark), attempts, 1).collect()}
    assert got[71]["step_duration_seconds"] == 60
    assert got[72]["step_duration_seconds"] == 240
    assert got[73]["step_duration_seconds"] is None and got[73]["quiz_id"] is None
    assert (got[72]["quiz_result"], got[72]["attempt_number"]) == ("PASS", 2)


def test_qualification_steps_signature_state(spark):
    steps = spark.createDataFrame(
        [(601, 1, 81, 1, 1, "QUALIFICATION_PROJECT", 1, "COMPLETE", D(2024, 1, 1), D(2024, 1, 1, 1)),
         (602, 1, 82, 1, 2, "QUALIFICATION_PROJECT", 1, "COMPLETE", D(2024, 1, 1), D(2024, 1, 1, 2))],
        STEPS)
    procs = spark.createDataFrame([(601, "COMPLETE"), (602, "OPEN")], "id bigint, status string")
    names = spark.createDataFrame([(1, "Sign")], "step_id bigint, step_name string")
    attrs = spark.createDataFrame([(81, 601, "Electronic Document", "doc-a"),
                                   (82, 602, "Electronic Document", "doc-b")],
                                  "process_step_id bigint, user_process_id bigint, name string, value string")
    sigs = spark.createDataFrame([(1, "doc-a"), (1, "doc-a")], "user_id bigint, document_id string")
    got = {r["user_id"]: r["signature_result"] for r in onboarding.qualification_steps(
        steps, procs, names, attrs, _memberships(spark), sigs, 1).collect()}
    assert got == {1: "COSIGNED", 2: "NOT_SIGNED"}


def test_quiz_attempts_numbered(spark):
    attempts = spark.createDataFrame(
        [(900, 1, "DONE", "FAIL", 40.0, D(2024, 1, 2), D(2024, 1, 2)),
         (900, 1, "DONE", "PASS", 90.0, D(2024, 1, 3), D(2024, 1, 3)),
         (901, 1, "DONE", "PASS", 90.0, D(2024, 1, 3), D(2024, 1, 3))],
        "quiz_id bigint, user_id bigint, status string, result string, score double, "
        "date_created timestamp_ntz, date_updated timestamp_ntz")
    resources = spark.createDataFrame([(900, 1, "QUALIFICATION"), (901, 1, "TRAINING")],
                                      "quiz_id bigint, project_id bigint, usage_type string")
    got = sorted((r["result"], r["attempt_number"], r["locale_id"]) for r in
                 onboarding.quiz_attempts(attempts, resources, _memberships(spark), 1).collect())
    assert got == [("FAIL", 1, 5), ("PASS", 2, 5)]


def test_quiz_attempts_of_all_projects(spark):
    attempts = spark.createDataFrame(
        [(900, 1, "DONE", "FAIL", 40.0, D(2024, 1, 2), D(2024, 1, 2)),
         (900, 1, "DONE", "PASS", 90.0, D(2024, 1, 3), D(2024, 1, 3)),
         (902, 1, "DONE", "PASS", 90.0, D(2024, 1, 3), D(2024, 1, 3))],
        "quiz_id bigint, user_id bigint, status string, result string, score double, "
        "date_created timestamp_ntz, date_updated timestamp_ntz")
    resources = spark.createDataFrame([(900, 1, "QUALIFICATION"), (900, 2, "QUALIFICATION"), (902, 2, "QUALIFICATION")],
                                      "quiz_id bigint, project_id bigint, usage_type string")
    got = sorted((r["project_id"], r["quiz_id"], r["attempt_number"]) for r in
                 onboarding.quiz_attempts(attempts, resources, _memberships(spark)).collect())
    assert got == [(1, 900, 1), (1, 900, 2), (2, 900, 1), (2, 900, 2), (2, 902, 1)]


def test_dim_quiz_direct_item_and_empty(spark):
    quizzes = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id bigint, title string")
    items = spark.createDataFrame([(20, 2), (30, 3)], "id bigint, quiz_id bigint")
    questions = spark.createDataFrame([(100, 1, None, "q1"), (200, None, 20, "q2")],
                                      "id bigint, quiz_id bigint, question_item_id bigint, "
                                      "question_text string")
    got = sorted((tuple(r) for r in onboarding.dim_quiz(quizzes, items, questions).collect()),
                 key=str)
    assert got == [(1, "A", 100, "q1"), (2, "B", 200, "q2"), (3, "C", None, None)]


def test_registration_processes_of_all_projects(spark):
    """Without a project id, every project counts, and "other" means other than the row's own."""
    t = dt.datetime
    processes = spark.createDataFrame(
        [(k, 1, "REGISTRATION_PROJECT", "n", "COMPLETE", t(2024, 1, 1), t(2024, 1, 1, 0, 1)) for k in (1, 2, 3)],
        "id bigint, user_id bigint, type string, name string, status string, date_created timestamp_ntz, "
        "date_updated timestamp_ntz")
    memberships = spark.createDataFrame([(1, 1, 5, 7, "ACTIVE"), (1, 2, 99, 7, "ACTIVE"), (1, 3, 300, 7, "ACTIVE")],
                                        "user_id bigint, registration_process_id bigint, project_id bigint, "
                                        "locale_id bigint, status string")
    lines = spark.createDataFrame([(1, 5, 7, "PAID", t(2024, 2, 1)), (1, 99, 7, "PAID", t(2024, 3, 1))],
                                  "user_id bigint, project_id bigint, locale_id bigint, invoice_status string, "
                                  "requested_at timestamp_ntz")
    people = spark.createDataFrame([(1, "ACTIVE")], "id bigint, status string")
    got = {r["project_id"]: r["other_latest_paid_invoice"] for r in onboarding.registration_processes(
        processes, memberships, people, lines).collect()}
    assert got == {5: t(2024, 3, 1), 99: t(2024, 2, 1), 300: t(2024, 3, 1)}
