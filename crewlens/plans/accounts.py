"""Account reviews: accounts of one person, use of closed accounts, and erasure on request."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.operators.similar import similar_texts
from crewlens.operators.tables import with_current
from crewlens.plans.recruiting import ACCOUNT_STATUS_SPELLS_SQL, account_status_spells
from crewlens.session import checkpoint_root
from crewlens.sources.loads import TableSet
from crewlens.sources.tables import Tables

#: Shorter names are too often nearly the same by chance.
LEAST_MAIL_NAME = 8
#: Results of a login that did not let the user in.
FAILED_LOGINS = ("FAILURE", "LOCKED")
#: Why an account is closed when its owner asked for it.
SELF_REQUESTED = "SELF_REQUESTED"


def linked_accounts(contributors: DataFrame) -> DataFrame:
    """Pairs of contributors whose e-mail names, before the last ``@``, are at most two edits apart.

    Case and blanks around the e-mail do not count.  Different names are compared once,
    however many accounts share them.
    """
    email = F.lower(F.trim("email"))
    name = F.regexp_extract(email, "(?s)^(.*)@", 1)
    names = (contributors.select(F.col("id").alias("user_id"), name.alias("name"))
             .where(F.length("name") >= LEAST_MAIL_NAME))
    shared = names.groupBy("name").count().where("count > 1")
    same = shared.select(F.col("name").alias("left"), F.col("name").alias("right"), F.lit(0).alias("edits"))
    first, second = (names.select(F.col("user_id").alias(user), F.col("name").alias(side))
                     for user, side in (("one", "left"), ("other", "right")))
    pairs = similar_texts(names, "name").unionByName(same).join(first, "left").join(second, "right")
    return pairs.where((F.col("edits") > 0) & (F.col("one") != F.col("other")) | (F.col("one") < F.col("other"))).select(
        F.least("one", "other").alias("user_id"), F.greatest("one", "other").alias("matched_user_id"), "edits")


def logins_by_status_spell(status_changes: DataFrame, activity: DataFrame) -> DataFrame:
    """Logins during each account status that a contributor has had, also where there are none.

    A login belongs to the status that held at its time; one that ended at once has none.
    """
    spells = account_status_spells(status_changes)
    lasting = F.coalesce(F.col("next_change_at") > F.col("date_created"), F.lit(True))
    marks = spells.where(lasting).select("user_id", "date_created", F.col("id").alias("spell"))
    logins = activity.where((F.col("type") == "LOGIN") & F.col("user_id").isNotNull()).select(
        "user_id", "date_created", "login_result", F.trim("ip_address").alias("ip"))
    counts = with_current(logins, marks, "user_id", "date_created", "spell").where("spell is not null").groupBy("spell").agg(
        F.count(F.lit(1)).alias("logins"), F.count_if(F.col("login_result").isin(*FAILED_LOGINS)).alias("failed_logins"),
        F.count_distinct("ip").alias("ip_addresses"), F.max("date_created").alias("last_login_at"))
    return (spells.withColumn("spell", F.when(lasting, F.col("id"))).join(counts, "spell", "left")
            .select("id", "user_id", "type", "date_created", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in (
                "logins", "failed_logins", "ip_addresses")], "last_login_at"))


def erase_contributors(target: TableSet, t: Tables, people: DataFrame | None = None) -> DataFrame:
    """Write copies of three tables without the personal data of ``people`` and publish them together.

    ``people`` has a column ``user_id``; by default it is everyone who asked for their
    account to be closed.  Their names and e-mails become NULL, and their logins and IP
    checks go.  Returns the rows before, erased and after for each table.
    """
    if people is None:
        people = t.contributors.where((F.col("status") == "TERMINATED") & (F.col("termination_reason") == SELF_REQUESTED)) \
            .select(F.col("id").alias("user_id"))
    people = people.select("user_id").where("user_id is not null").distinct()
    marked = t.contributors.join(people.select(F.col("user_id").alias("id"), F.lit(True).alias("_gone")), "id", "left")
    personal = ("first_name", "last_name", "email")
    gone_logins = t.activity_log.join(people, "user_id", "left_semi").select(F.col("id").alias("login_id")).distinct()
    kept = {
        "contributors": marked.select(*[
            F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in t.contributors.columns]),
        "activity_log": t.activity_log.join(people, "user_id", "left_anti").select(*t.activity_log.columns),
        "ip_quality": t.ip_quality.join(people, "user_id", "left_anti").join(gone_logins, "login_id", "left_anti")
        .select(*t.ip_quality.columns),
    }
    run = target.start()
    copies = {name: target.write(run, name, rows) for name, rows in kept.items()}
    target.publish(run)
    report = None
    for name, copy in copies.items():
        before, after = (df.agg(F.count(F.lit(1)).alias(c)) for df, c in ((t[name], "rows_before"), (copy, "rows_after")))
        row = before.join(after).withColumn("table_name", F.lit(name))
        if name == "contributors":
            row = row.join(marked.agg(F.count("_gone").alias("rows_erased")))
        else:
            row = row.withColumn("rows_erased", F.col("rows_before") - F.col("rows_after"))
        row = row.select("table_name", "rows_before", "rows_erased", "rows_after")
        report = row if report is None else report.unionByName(row)
    return report


def erased_tables(spark: SparkSession, tables_dir: str) -> TableSet:
    """The published copies of one source folder without erased people."""
    source = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()
    return TableSet(spark, f"{checkpoint_root(spark)}/crewlens/erased/{source}")


def linked_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_accounts(Tables(spark, tables_dir).contributors)


def logins_by_status_spell_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return logins_by_status_spell(t.status_changes, t.activity_log)


def erase_contributors_job(spark: SparkSession, tables_dir: str, people: DataFrame | None = None) -> DataFrame:
    return erase_contributors(erased_tables(spark, tables_dir), Tables(spark, tables_dir), people)


# --- DuckDB statements of the same results, for tests -------------------------------

LOGINS_BY_STATUS_SPELL_SQL = f"""
WITH s AS ({ACCOUNT_STATUS_SPELLS_SQL}),
l AS (SELECT * FROM activity_log WHERE type = 'LOGIN' AND user_id IS NOT NULL)
SELECT s.id, s.user_id, s.type, s.date_created, COUNT(l.id) AS logins,
       COUNT(l.id) FILTER (l.login_result IN ('FAILURE', 'LOCKED')) AS failed_logins,
       COUNT(DISTINCT trim(l.ip_address)) AS ip_addresses, MAX(l.date_created) AS last_login_at
FROM s LEFT JOIN l ON l.user_id = s.user_id AND l.date_created >= s.date_created
  AND (s.next_change_at IS NULL OR l.date_created < s.next_change_at)
GROUP BY s.id, s.user_id, s.type, s.date_created, s.next_change_at
"""

ERASE_CONTRIBUTORS_SQL = """
WITH p AS (SELECT id FROM contributors WHERE status = 'TERMINATED' AND termination_reason = 'SELF_REQUESTED'),
a AS (SELECT id FROM activity_log WHERE user_id IN (SELECT id FROM p)), counts AS (
  SELECT 'contributors' AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (id IN (SELECT id FROM p)) AS rows_erased
  FROM contributors
  UNION ALL SELECT 'activity_log', COUNT(*), COUNT(*) FILTER (user_id IN (SELECT id FROM p)) FROM activity_log
  UNION ALL SELECT 'ip_quality', COUNT(*),
    COUNT(*) FILTER (user_id IN (SELECT id FROM p) OR login_id IN (SELECT id FROM a)) FROM ip_quality
)
SELECT *, CASE table_name WHEN 'contributors' THEN rows_before ELSE rows_before - rows_erased END AS rows_after FROM counts
"""
