"""Shared business vocabulary and run-time defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crewlens.session import new_work_dir

# Default run time for reproducible reports; jobs take ``as_of`` explicitly.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)

# Account statuses of staff, excluded from contributor reporting.
STAFF_STATUSES = ("INTERNAL", "PARTNER")
# Account statuses of contributors who are working.
WORKING_STATUSES = ("ACTIVE", "EXPRESS_ACTIVE")
# Live account statuses that make a contributor reachable, with a recent login.
REACHABLE_STATUSES = (
    "ACTIVE", "CONTRACT_PENDING", "IN_ACTIVATION_QUEUE", "PAYONEER_SETUP",
    "EXPRESS_QUALIFYING", "EXPRESS_ACTIVE", "SCREENED", "REGISTERED",
    "APPLICATION_RECEIVED", "ON_HOLD", "STAGED",
)
# Membership statuses that end a contributor's work on a project.
EXIT_STATUSES = ("REVOKED", "REJECTED", "BLOCKED", "ABANDONED", "EXAM_FAILED")
# Termination reason of accounts closed for fraud.
MALICIOUS = "MALICIOUSNESS"


def scratch_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Used where a job publishes a table that later steps read, and to cut long
    lineages so a lost executor recomputes from the written table only.
    """
    path = new_work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
