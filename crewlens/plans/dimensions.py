"""Dimension tables: projects, project work-type labels, locales and contributors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.dates import month_start, ts_literal
from crewlens.functions.keys import surrogate_key
from crewlens.operators.tables import blank_to_null, select_except
from crewlens.plans.common import DEFAULT_AS_OF
from crewlens.session import new_work_dir
from crewlens.sources.loads import TableSet, upsert, write_clustered
from crewlens.sources.lookups import country_names
from crewlens.sources.tables import Tables

# Label given when no keyword rule matches a project's notes.
DEFAULT_LABEL = "Needs Updating"
# Ordered (keyword, label) rules for the work type; the first keyword found wins,
# so a longer keyword must precede a shorter one it contains.
WORK_TYPE_RULES = (
    ("search relevance", "Relevance"), ("query intent", "Relevance"), ("ads quality", "Ads"),
    ("ads", "Ads"), ("audio transcription", "Speech"), ("speech collection", "Speech"),
    ("transcription", "Speech"),
)
# Ordered (keyword, label) rules for the product area.
AREA_RULES = (
    ("maps review", "Maps"), ("map pins", "Maps"), ("LLM rating", "GenAI"),
    ("content moderation", "Safety"),
)
# Personal columns left out of the public contributor table.
PERSONAL_COLUMNS = ("first_name", "last_name", "email")


def dim_projects(projects: DataFrame) -> DataFrame:
    """Project dimension: renamed projection plus the creation month."""
    return projects.select(
        F.col("id").alias("project_id"), F.col("name").alias("project_name"),
        F.col("type").alias("project_type"), F.col("status").alias("project_status"),
        F.col("customer_id").alias("client_id"), "rate_type",
        F.col("date_created").alias("created_at"),
        month_start("date_created").alias("created_month"))


def keyword_label(text: Column, rules, default: str = DEFAULT_LABEL) -> Column:
    """Label of the first rule whose keyword occurs in ``text`` (case-sensitive)."""
    expr = None
    for keyword, label in rules:
        hit = F.coalesce(F.instr(text, keyword) > 0, F.lit(False))
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def classify_projects(projects: DataFrame, work_type_rules=WORK_TYPE_RULES,
                      area_rules=AREA_RULES, default: str = DEFAULT_LABEL) -> DataFrame:
    """Work type and product area of each project from its free-text notes."""
    notes = F.col("internal_notes")
    return projects.select(
        F.col("id").alias("project_id"), "name", "customer_id",
        keyword_label(notes, work_type_rules, default).alias("work_type"),
        keyword_label(notes, area_rules, default).alias("area"), "internal_notes")


def language_names(locales: DataFrame) -> DataFrame:
    """Language lookup derived from locale names such as ``German (AU)``."""
    name = F.trim(F.regexp_extract(F.col("name"), r"^([^(]+)", 1))
    return (locales.where(F.col("language_3").isNotNull())
            .groupBy("language_3").agg(F.min(name).alias("language_full")))


def dim_locales(locales: DataFrame, languages: DataFrame, countries: DataFrame) -> DataFrame:
    """Locale dimension with language and country names; unmatched locales drop out.

    ``languages`` has ``language_3, language_full``; ``countries`` has
    ``country_3, country_full``.  Both are small lookups joined by key.
    """
    return (locales.join(languages, on="language_3", how="inner")
            .join(countries, on="country_3", how="inner")
            .select(F.col("id").alias("locale_id"), F.col("name").alias("locale_name"),
                    "code", "code_3", "language", "language_3", "language_full", "country",
                    "country_3", "country_full"))


def contributors_public(contributors: DataFrame) -> DataFrame:
    """Contributors without personal columns, '' turned into NULL."""
    return blank_to_null(select_except(contributors, list(PERSONAL_COLUMNS)))


def contributor_locale_parts(contributors: DataFrame) -> DataFrame:
    """Language and dialect codes of each contributor's primary locale, keyed by hash."""
    loc = F.col("primary_locale")
    return contributors.select(
        "id", F.substring(loc, 1, 3).alias("language"), F.substring(loc, 5, 3).alias("dialect"),
        surrogate_key("id", "country", "primary_locale").alias("row_key"))


# --- entry points --------------------------------------------------------------------


def publish_dim_projects(spark: SparkSession, projects: DataFrame, path: str) -> DataFrame:
    """Replace the project dimension at ``path``, clustered and sorted by project id."""
    write_clustered(dim_projects(projects), path, ["project_id"], ["project_id"])
    return spark.read.parquet(path)


def dim_projects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_dim_projects(spark, Tables(spark, tables_dir).projects,
                                new_work_dir(spark, "dim_projects"))


def classify_projects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_projects(Tables(spark, tables_dir).projects)


def dim_locales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locale dimension with language names derived from the locale names and English country names."""
    locales = Tables(spark, tables_dir).locales
    return dim_locales(locales, language_names(locales), country_names(spark))


def contributors_public_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contributors_public(Tables(spark, tables_dir).contributors)


def contributor_locale_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contributor_locale_parts(Tables(spark, tables_dir).contributors)


# --- DuckDB statements of the same results, for tests -------------------------------

DIM_PROJECTS_SQL = """
SELECT id AS project_id, name AS project_name, type AS project_type, status AS project_status,
       customer_id AS client_id, rate_type, date_created AS created_at,
       CAST(date_trunc('month', date_created) AS DATE) AS created_month
FROM projects
"""

CLASSIFY_PROJECTS_SQL = """
SELECT id AS project_id, name, customer_id,
  CASE WHEN contains(internal_notes, 'search relevance') THEN 'Relevance'
       WHEN contains(internal_notes, 'query intent') THEN 'Relevance'
       WHEN contains(internal_notes, 'ads quality') THEN 'Ads'
       WHEN contains(internal_notes, 'ads') THEN 'Ads'
       WHEN contains(internal_notes, 'audio transcription') THEN 'Speech'
       WHEN contains(internal_notes, 'speech collection') THEN 'Speech'
       WHEN contains(internal_notes, 'transcription') THEN 'Speech'
       ELSE 'Needs Updating' END AS work_type,
  CASE WHEN contains(internal_notes, 'maps review') THEN 'Maps'
       WHEN contains(internal_notes, 'map pins') THEN 'Maps'
       WHEN contains(internal_notes, 'LLM rating') THEN 'GenAI'
       WHEN contains(internal_notes, 'content moderation') THEN 'Safety'
       ELSE 'Needs Updating' END AS area,
  internal_notes
FROM projects
"""

CONTRIBUTORS_PUBLIC_SQL = """
SELECT id, NULLIF(status, '') AS status, NULLIF(country, '') AS country, tenant_id, campaign_id,
       NULLIF(primary_locale, '') AS primary_locale, NULLIF(termination_reason, '') AS termination_reason,
       first_hired_date, date_created, date_updated
FROM contributors
"""

CONTRIBUTOR_LOCALE_PARTS_SQL = """
SELECT id, substring(primary_locale, 1, 3) AS language, substring(primary_locale, 5, 3) AS dialect,
       md5(COALESCE(CAST(id AS VARCHAR), '') || '-' || COALESCE(country, '') || '-' ||
           COALESCE(primary_locale, '')) AS row_key
FROM contributors
"""


# --- reference dimensions, employees and published match tables ----------------------


def stamp(df: DataFrame, renames: dict[str, str], as_of) -> DataFrame:
    """Rename-and-stamp copy: the listed columns renamed, plus the load time."""
    return df.select(*[F.col(src).alias(dst) for src, dst in renames.items()],
                     ts_literal(as_of).alias("loaded_at"))


def reference_dimensions(customer: DataFrame, projects: DataFrame, contributors: DataFrame,
                         nation: DataFrame, region: DataFrame, as_of) -> dict[str, DataFrame]:
    """Customers, clients (the customers projects bill), teams (tenants) and
    organisations (regions with their nations) as stamped dimension tables."""
    clients = projects.groupBy("customer_id").agg(F.count(F.lit(1)).alias("projects"))
    teams = (contributors.where(F.col("tenant_id").isNotNull()).groupBy("tenant_id")
             .agg(F.count(F.lit(1)).alias("members"),
                  F.count_if(F.col("status").isin("INTERNAL", "PARTNER")).alias("staff")))
    orgs = nation.join(region.withColumnRenamed("r_regionkey", "n_regionkey"), on="n_regionkey")
    return {
        "dim_customers": stamp(customer, {"c_custkey": "customer_id", "c_name": "customer_name",
                                          "c_nationkey": "nation_id",
                                          "c_mktsegment": "segment"}, as_of),
        "dim_clients": stamp(clients, {"customer_id": "client_id", "projects": "projects"}, as_of),
        "dim_teams": stamp(teams, {"tenant_id": "team_id", "members": "members",
                                   "staff": "staff"}, as_of),
        "dim_organizations": stamp(orgs, {"n_nationkey": "organization_id",
                                          "n_name": "organization_name",
                                          "r_name": "region_name"}, as_of),
    }


def stacked_dimensions(dims: dict[str, DataFrame], id_cols: dict[str, str],
                       name_cols: dict[str, str | None]) -> DataFrame:
    """One row per dimension member: (dimension, member_id, member_name, loaded_at)."""
    parts = []
    for dim, df in dims.items():
        name = F.col(name_cols[dim]).cast("string") if name_cols.get(dim) else F.lit(None).cast("string")
        parts.append(df.select(F.lit(dim).alias("dimension"),
                               F.col(id_cols[dim]).cast("long").alias("member_id"),
                               name.alias("member_name"), "loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _matches(contributors: DataFrame, parts: list, match_type: str) -> DataFrame:
    """Contributors with equal ``parts``, none of them blank, each mapped to the
    smallest id of its group (one row per contributor, not per pair)."""
    key = F.struct(*[F.when(p != "", p).alias(f"p{i}") for i, p in enumerate(parts)])
    rows = contributors.select(F.col("id").alias("user_id"), key.alias("key")).where(
        " AND ".join(f"key.p{i} IS NOT NULL" for i in range(len(parts))))
    groups = rows.groupBy("key").agg(F.min("user_id").alias("matched_user_id"),
                                     F.count(F.lit(1)).alias("group_size"))
    return (rows.join(groups.where(F.col("group_size") > 1), on="key")
            .select("user_id", "matched_user_id", "group_size", F.lit(match_type).alias("match_type")))


def contributor_matches(contributors: DataFrame) -> DataFrame:
    """Contributors that share an e-mail, or a full name and country, in any case
    and with any outer blanks."""
    first, last, email, country = (F.lower(F.trim(F.col(c))) for c in (
        "first_name", "last_name", "email", "country"))
    return _matches(contributors, [email], "same_email").unionByName(
        _matches(contributors, [first, last, country], "same_name"))


def publish(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Plain copy of a computed match table to ``path``, replacing it."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dim_employees(existing: DataFrame | None, users: DataFrame, team_members: DataFrame,
                  teams: DataFrame, role: str, as_of) -> DataFrame:
    """Distinct members of teams with ``role``, upserted by user id.

    ``team_members`` has ``user_id, team_id``; ``teams`` has ``team_id, role``.
    Users who leave such teams stay in the dimension (an upsert never deletes).
    """
    role_teams = teams.where(F.col("role") == role).select("team_id")
    members = team_members.join(role_teams, on="team_id", how="left_semi").select("user_id").distinct()
    batch = (users.select(F.col("id").alias("user_id"), F.trim("first_name").alias("first_name"),
                          F.trim("last_name").alias("last_name"),
                          F.lower(F.trim("email")).alias("email"), "status")
             .join(members, on="user_id", how="left_semi")
             .withColumn("loaded_at", ts_literal(as_of)))
    return batch if existing is None else upsert(existing, batch, ["user_id"])


def reference_dimensions_job(spark: SparkSession, tables_dir: str, as_of=None, target_root: str | None = None) -> DataFrame:
    """Write the four dimensions as tables, publish them together and list all their members.

    The tables stay below ``target_root`` (a fresh folder under the checkpoint root when
    not given), where ``TableSet.read`` finds each by its name.
    """
    t = Tables(spark, tables_dir)
    target = TableSet(spark, target_root or new_work_dir(spark, "reference_dimensions"))
    run = target.start()
    dims = {name: target.write(run, name, rows) for name, rows in reference_dimensions(
        t.customer, t.projects, t.contributors, t.nation, t.region, as_of or DEFAULT_AS_OF).items()}
    target.publish(run)
    return stacked_dimensions(
        dims, {"dim_customers": "customer_id", "dim_clients": "client_id",
               "dim_teams": "team_id", "dim_organizations": "organization_id"},
        {"dim_customers": "customer_name", "dim_clients": None, "dim_teams": None,
         "dim_organizations": "organization_name"})


def fraud_match_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the matches between contributors as a table and return it."""
    matches = contributor_matches(Tables(spark, tables_dir).contributors)
    return publish(spark, matches, new_work_dir(spark, "contributor_matches"))


#: All columns but the country's name, which no table holds.
DIM_LOCALES_SQL = """
WITH lang AS (
  SELECT language_3, MIN(trim(regexp_extract(name, '^([^(]+)', 1))) AS language_full
  FROM locales WHERE language_3 IS NOT NULL GROUP BY 1
)
SELECT l.id AS locale_id, l.name AS locale_name, l.code, l.code_3, l.language, l.language_3,
       lang.language_full, l.country, l.country_3
FROM locales l JOIN lang ON lang.language_3 = l.language_3 WHERE l.country_3 IS NOT NULL
"""

FRAUD_MATCH_COPIES_SQL = """
WITH c AS (SELECT id AS user_id, lower(trim(email)) AS e, lower(trim(first_name)) AS f,
                  lower(trim(last_name)) AS l, lower(trim(country)) AS n FROM contributors),
k AS (
  SELECT user_id, 'same_email' AS match_type, [e] AS parts FROM c WHERE e <> ''
  UNION ALL SELECT user_id, 'same_name', [f, l, n] FROM c WHERE f <> '' AND l <> '' AND n <> ''
)
SELECT user_id, MIN(user_id) OVER w AS matched_user_id, COUNT(*) OVER w AS group_size, match_type
FROM k WINDOW w AS (PARTITION BY match_type, parts) QUALIFY COUNT(*) OVER w > 1
"""

REFERENCE_DIMENSIONS_SQL = """
SELECT 'dim_customers' AS dimension, c_custkey AS member_id, CAST(c_name AS VARCHAR) AS member_name,
       TIMESTAMP '2025-01-01 00:00:00' AS loaded_at FROM customer
UNION ALL
SELECT 'dim_clients', customer_id, NULL, TIMESTAMP '2025-01-01 00:00:00' FROM projects GROUP BY customer_id
UNION ALL
SELECT 'dim_teams', tenant_id, NULL, TIMESTAMP '2025-01-01 00:00:00' FROM contributors
WHERE tenant_id IS NOT NULL GROUP BY tenant_id
UNION ALL
SELECT 'dim_organizations', n_nationkey, CAST(n_name AS VARCHAR), TIMESTAMP '2025-01-01 00:00:00'
FROM nation JOIN region ON r_regionkey = n_regionkey
"""
