"""Fraud screening: IP reputation history, enriched logins, IP risk, shared IPs.

The raw reputation feed is re-delivered, so every consumer reads the current
row per delivery id from the ingested history, never the raw feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.dates import (as_datetime, boundary_diff, parse_slash_stamp,
                                      ts_literal)
from crewlens.functions.numbers import haversine, width_bucket
from crewlens.operators.tables import date_spine_between, deduplicate, lag_within
from crewlens.plans.common import DEFAULT_AS_OF, MALICIOUS
from crewlens.session import new_work_dir
from crewlens.sources.loads import read_loads, upsert_load
from crewlens.sources.tables import Tables

IP_QUALITY_COLUMNS = [
    "id", "login_id", "user_id", "ip_address", "country_code", "created_at", "login_at",
    "latitude", "longitude", "fraud_score", "vpn", "active_vpn", "tor", "proxy", "bot_status",
]
# Live account statuses whose holders count as matches on a shared IP.
LIVE_MATCH_STATUSES = ("ACTIVE", "EXPRESS_ACTIVE", "CONTRACT_PENDING", "APPLICATION_RECEIVED",
                       "EXPRESS_QUALIFYING", "STAGED", "IN_ACTIVATION_QUEUE", "PAYONEER_SETUP")
# Home countries and IP countries whose combination fails a login outright.
FAIL_HOME_COUNTRIES = ("AE", "AT", "AU", "BE", "CA", "CH", "DE", "DK", "ES", "FI", "FR", "GB",
                       "UK", "IE", "JP", "LI", "NL", "NO", "SA", "SE", "US")
FAIL_IP_COUNTRIES = ("UA", "BR", "BY", "CY", "EG", "IN", "MA", "MD", "NG", "PL", "RO", "RU",
                     "TH", "VN")
# Country code that always needs a review.
WATCHED_COUNTRY = "PH"


# --- reputation history ------------------------------------------------------------


def parse_ip_quality(raw: DataFrame) -> DataFrame:
    """Raw feed rows with both text stamps parsed (unparseable text gives NULL)."""
    return raw.select(*[parse_slash_stamp(c).alias(c) if c in ("created_at", "login_at")
                        else F.col(c) for c in IP_QUALITY_COLUMNS])


def latest_delivery(parsed: DataFrame) -> DataFrame:
    """Per delivery id, the row with the latest created_at (NULL last), then the
    larger score; remaining ties are broken on the other columns so reruns agree."""
    order = [F.col("created_at").desc_nulls_last(), F.col("fraud_score").desc_nulls_last(),
             F.col("login_id").desc_nulls_last(), F.col("login_at").desc_nulls_last(),
             F.col("user_id").desc_nulls_last(), F.col("ip_address").desc_nulls_last()]
    return deduplicate(parsed, ["id"], order)


def ip_quality_batch(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The feed as one current row per id, stamped with the load time."""
    return latest_delivery(parse_ip_quality(raw)).withColumn(
        "loaded_at", ts_literal(as_of))


def ingest_ip_quality(spark: SparkSession, raw: DataFrame, history_root: str,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upsert the feed into the history table and return the history.

    The batch becomes a new partition once it is complete, so a failed
    run leaves the previous history intact; rerunning the same batch changes nothing.
    """
    return upsert_load(spark, history_root, ip_quality_batch(raw, as_of), ["id"])


# --- logins ------------------------------------------------------------------------


def enriched_logins(activity: DataFrame, ip_current: DataFrame, as_of=DEFAULT_AS_OF,
                    blocked_ips: list | DataFrame | None = None, days: int = 45) -> DataFrame:
    """Recent activity with a known user and IP, minus blocked IPs, joined by
    login id to the current reputation signals.

    ``blocked_ips`` is a list (NULL entries ignored) or a one-column DataFrame,
    which is applied as an anti join however long it grows.
    """
    since = dt.datetime.combine(as_datetime(as_of).date() - dt.timedelta(days=days), dt.time())
    acts = activity.where((F.col("date_created") >= ts_literal(since))
                          & F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
    if isinstance(blocked_ips, DataFrame):
        blocked = blocked_ips.select(F.col(blocked_ips.columns[0]).alias("ip_address")).where(
            F.col("ip_address").isNotNull()).distinct()
        acts = acts.join(blocked, on="ip_address", how="left_anti")
    else:
        listed = [ip for ip in (blocked_ips or []) if ip is not None]
        if listed:
            acts = acts.where(~F.col("ip_address").isin(listed))
    scores = deduplicate(
        ip_current, ["login_id"],
        [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    ).select(F.col("login_id"), F.col("ip_address").alias("scored_ip_address"),
             "country_code", "active_vpn", "vpn", "tor", "proxy", "bot_status")
    joined = acts.select(F.col("id").alias("login_id"), "user_id", "ip_address",
                         "date_created").join(scores, on="login_id", how="left")
    return joined.select(
        "login_id", "user_id", "ip_address", "date_created", "scored_ip_address",
        F.coalesce(F.col("country_code"), F.lit("")).alias("ip_country_code"),
        F.coalesce(F.col("active_vpn"), F.lit(False)).alias("active_vpn"),
        "vpn", "tor", "proxy",
        F.coalesce(F.col("bot_status"), F.lit(False)).alias("bot_status"))


def ip_risk(logins: DataFrame, contributors: DataFrame, as_of=DEFAULT_AS_OF,
            fail_home=FAIL_HOME_COUNTRIES, fail_ip=FAIL_IP_COUNTRIES,
            watched: str = WATCHED_COUNTRY, recent_days: int = 7) -> DataFrame:
    """Per contributor and IP signal combination: occurrences, first and last
    seen, recency, home-country checks, and fail / review flags with a reason."""
    keys = ["user_id", "ip_address", "ip_country_code", "vpn", "bot_status"]
    grouped = logins.groupBy(*keys).agg(
        F.count("ip_address").alias("occurrences"),
        F.min("date_created").alias("first_seen"),
        F.max("date_created").alias("last_seen"))
    homes = contributors.select(F.col("id").alias("user_id"), F.col("country").alias("home"))
    g = grouped.join(homes, on="user_id", how="left")
    as_of_lit = ts_literal(as_of)
    ipc, home = F.col("ip_country_code"), F.col("home")
    recency = F.when(boundary_diff("day", F.col("last_seen"), as_of_lit) < recent_days,
                     "Recent").otherwise("Stale")
    missing = ipc.isNull() | (ipc == "") | home.isNull() | (home == "")
    mismatch = F.when(missing, "").when(ipc == home, "OK").otherwise("Country Mismatch")
    fail = F.when(home.isin(*fail_home) & ipc.isin(*fail_ip), "Take5-Fail").otherwise("")
    reason = (F.when(F.col("ip_address").isNull(), F.lit("no IP"))
              .when(F.col("country_mismatch") != "OK", F.concat(ipc, F.lit("/"), home))
              .when((ipc == watched) | (home == watched), F.lit(f"from {watched}")))
    needs = (F.col("ip_address").isNull() | (F.col("country_mismatch") != "OK")
             | F.coalesce((ipc == watched) | (home == watched), F.lit(False)))
    return (g.withColumn("recency", recency)
            .withColumn("country_mismatch", mismatch)
            .withColumn("fail", fail)
            .withColumn("review", F.when(needs, "Take5-NeedsReview").otherwise(""))
            .withColumn("review_reason", F.when(needs, reason).otherwise(""))
            .withColumn("recent_bot", (F.col("recency") == "Recent") & F.col("bot_status"))
            .select(*keys, "occurrences", "first_seen", "last_seen", "recency",
                    "country_mismatch", "recent_bot", "fail", "review", "review_reason"))


#: Users of one IP whose matches are made in one task.
USERS_PER_PART = 200


def shared_ip_pairs(logins: DataFrame, activity: DataFrame, contributors: DataFrame,
                    live_statuses=LIVE_MATCH_STATUSES) -> DataFrame:
    """Directed pairs of different contributors seen on one IP, where the matched
    one is live (recent logins) or was terminated for maliciousness (any time).

    Output grows with the square of users per IP by definition, so the users of
    a busy IP are spread over several tasks.
    """
    left = logins.select("user_id", "ip_address").distinct()
    live_users = contributors.where(F.col("status").isin(*live_statuses)).select(
        F.col("id").alias("user_id"))
    live = left.join(live_users, on="user_id", how="left_semi")
    bad_users = contributors.where(F.col("termination_reason") == MALICIOUS).select(
        F.col("id").alias("user_id"))
    terminated = (activity.where(F.col("ip_address").isNotNull())
                  .select("user_id", "ip_address")
                  .join(bad_users, on="user_id", how="left_semi").distinct())

    # A busy IP's users are dealt to several parts, each of which meets all matches of the IP.
    parts = left.groupBy("ip_address").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(float(USERS_PER_PART))).cast("int").alias("parts"))
    dealt = left.join(parts, on="ip_address").select(
        "ip_address", "user_id", F.pmod(F.xxhash64("user_id"), F.col("parts")).cast("int").alias("part"))

    def pairs(other: DataFrame, label: str) -> DataFrame:
        o = (other.select(F.col("user_id").alias("matched_user_id"), "ip_address").join(parts, on="ip_address")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
        return (dealt.join(o, on=["ip_address", "part"])
                .where(F.col("user_id") != F.col("matched_user_id"))
                .select("ip_address", "user_id", "matched_user_id",
                        F.lit(label).alias("matched_status")))

    return pairs(live, "NOT TERMINATED").unionByName(pairs(terminated, "TERMINATED"))


def impossible_travel(ip_current: DataFrame, min_km: float = 500.0,
                      max_kmh: float = 900.0) -> DataFrame:
    """Consecutive scored logins of a contributor too far apart for the time between.

    The previous login comes from a per-user, per-day window plus the last
    login of the user's previous active day, so one very active user never
    lands in a single task.
    """
    pts = ip_current.where(F.col("user_id").isNotNull() & F.col("login_at").isNotNull()
                           & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                           ).select("user_id", "id", "login_at", "latitude", "longitude")
    prev = lag_within(pts, ["user_id"], ["login_at", "id"],
                      ["id", "login_at", "latitude", "longitude"],
                      bucket=F.to_date("login_at"))
    dist = haversine("prev_latitude", "prev_longitude", "latitude", "longitude", "km")
    hours = F.timestamp_diff("MICROSECOND", F.col("prev_login_at"), F.col("login_at")) / 3.6e9
    pairs = (prev.where(F.col("prev_id").isNotNull())
             .select("user_id", "id", "prev_id", dist.alias("distance_km"),
                     hours.cast("double").alias("hours")))
    return pairs.where((F.col("distance_km") > min_km)
                       & ((F.col("hours") == 0)
                          | (F.col("distance_km") / F.col("hours") > max_kmh)))


def fraud_score_histogram(ip_current: DataFrame, n: int = 10) -> DataFrame:
    """Current fraud scores per equal-width bucket of [0, 100), split by VPN flag."""
    return (ip_current.withColumn("bucket", width_bucket("fraud_score", 0, 100, n))
            .groupBy("vpn", "bucket").agg(F.count(F.lit(1)).alias("logins")))


def _logins(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("type") == "LOGIN")


def top_login_ips(activity: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` IP addresses with most logins (ties by address), with distinct users."""
    per_ip = (_logins(activity).where(F.col("ip_address").isNotNull())
              .groupBy("ip_address")
              .agg(F.count(F.lit(1)).alias("logins"),
                   F.count_distinct("user_id").alias("users")))
    top = per_ip.orderBy(F.col("logins").desc(), F.col("ip_address").asc()).limit(k)
    # The ranking window sees only the k rows kept by the top-k step.
    rank = F.row_number().over(Window.orderBy(F.col("logins").desc(), F.col("ip_address")))
    return top.select(rank.cast("int").alias("rank"), "ip_address", "logins", "users")


def login_ip_list(activity: DataFrame) -> DataFrame:
    """Per contributor, the sorted, comma-joined distinct login IPs with their count."""
    rows = _logins(activity).where(F.col("user_id").isNotNull()
                                   & F.col("ip_address").isNotNull())
    per_ip = rows.groupBy("user_id", "ip_address").agg(
        F.bool_or(F.coalesce(F.col("login_result") != "SUCCESS", F.lit(False))).alias("fail"))
    return per_ip.groupBy("user_id").agg(
        F.array_join(F.array_sort(F.collect_list("ip_address")), ", ").alias("ips"),
        F.count(F.lit(1)).alias("ip_count"),
        F.bool_or("fail").alias("any_failure"))


def daily_login_funnel(activity: DataFrame) -> DataFrame:
    """Per calendar day over the whole span: logins, failures, users and IPs.

    The day spine is generated on an executor from the span's two bounds, and
    days without logins are zero.
    """
    logins = _logins(activity).withColumn("day", F.to_date("date_created"))
    daily = logins.groupBy("day").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(F.coalesce(F.col("login_result") != "SUCCESS", F.lit(True)))
        .alias("failures"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("ip_address").alias("ips"))
    bounds = activity.agg(F.min("date_created").alias("lo"), F.max("date_created").alias("hi"))
    spine = date_spine_between(bounds, "lo", "hi", "day")
    out = spine.join(daily, on="day", how="left")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ("logins", "failures", "users", "ips")])


# --- entry points --------------------------------------------------------------------


def current_ip_quality(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       history_root: str | None = None) -> DataFrame:
    """Current reputation rows: the persisted history when ``history_root`` names
    one, else the feed reduced to its latest delivery per id (the same rows a
    load into an empty history holds)."""
    if history_root:
        return read_loads(spark, history_root, ["id"])
    return ip_quality_batch(Tables(spark, tables_dir).ip_quality, as_of)


def ingest_ip_quality_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          history_root: str | None = None) -> DataFrame:
    """Load the feed into the history at ``history_root`` (a fresh folder under the
    checkpoint root when not given) and return the history after the load."""
    root = history_root or new_work_dir(spark, "ip_quality_history")
    return ingest_ip_quality(spark, Tables(spark, tables_dir).ip_quality, root, as_of).select(
        *IP_QUALITY_COLUMNS, "loaded_at")


def enriched_logins_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        blocked_ips=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enriched_logins(t.activity_log, current_ip_quality(spark, tables_dir, as_of), as_of,
                           blocked_ips)


def ip_risk_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ip_risk(enriched_logins_job(spark, tables_dir, as_of), t.contributors, as_of)


def shared_ip_pairs_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shared_ip_pairs(enriched_logins_job(spark, tables_dir, as_of), t.activity_log,
                           t.contributors)


def impossible_travel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impossible_travel(current_ip_quality(spark, tables_dir))


def fraud_score_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_score_histogram(current_ip_quality(spark, tables_dir))


def top_login_ips_job(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return top_login_ips(Tables(spark, tables_dir).activity_log, k)


def login_ip_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_ip_list(Tables(spark, tables_dir).activity_log)


def daily_login_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_login_funnel(Tables(spark, tables_dir).activity_log)


# --- DuckDB statements of the same results, for tests -------------------------------

_PARSE = """CASE WHEN regexp_matches({c}, '^\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
  THEN try_strptime({c}, ['%Y/%m/%d %H:%M:%S.%f', '%Y/%m/%d %H:%M:%S']) END"""

IP_CURRENT_SQL = f"""
WITH parsed AS (
  SELECT id, login_id, user_id, ip_address, country_code,
         {_PARSE.format(c='created_at')} AS created_at, {_PARSE.format(c='login_at')} AS login_at,
         latitude, longitude, fraud_score, vpn, active_vpn, tor, proxy, bot_status
  FROM ip_quality
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST,
     fraud_score DESC NULLS LAST, login_id DESC NULLS LAST, login_at DESC NULLS LAST,
     user_id DESC NULLS LAST, ip_address DESC NULLS LAST) AS rn
  FROM parsed) WHERE rn = 1
"""

INGEST_IP_QUALITY_SQL = f"""
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS loaded_at FROM ({IP_CURRENT_SQL})
"""

ENRICHED_LOGINS_SQL = f"""
WITH cur AS ({IP_CURRENT_SQL}),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY login_id ORDER BY created_at DESC NULLS LAST, id DESC) rn
    FROM cur) WHERE rn = 1)
SELECT a.id AS login_id, a.user_id, a.ip_address, a.date_created, b.ip_address AS scored_ip_address,
       COALESCE(b.country_code, '') AS ip_country_code, COALESCE(b.active_vpn, FALSE) AS active_vpn,
       b.vpn, b.tor, b.proxy, COALESCE(b.bot_status, FALSE) AS bot_status
FROM activity_log a LEFT JOIN best b ON b.login_id = a.id
WHERE a.date_created >= TIMESTAMP '2024-11-17 00:00:00' AND a.user_id IS NOT NULL
  AND a.ip_address IS NOT NULL
"""

IP_RISK_SQL = f"""
WITH l AS ({ENRICHED_LOGINS_SQL}),
g AS (
  SELECT user_id, ip_address, ip_country_code, vpn, bot_status, COUNT(ip_address) AS occurrences,
         MIN(date_created) AS first_seen, MAX(date_created) AS last_seen
  FROM l GROUP BY ALL
), h AS (
  SELECT g.*, c.country AS home,
    CASE WHEN date_diff('day', g.last_seen, TIMESTAMP '2025-01-01 00:00:00') < 7 THEN 'Recent' ELSE 'Stale' END AS recency,
    CASE WHEN g.ip_country_code IS NULL OR g.ip_country_code = '' OR c.country IS NULL OR c.country = '' THEN ''
         WHEN g.ip_country_code = c.country THEN 'OK' ELSE 'Country Mismatch' END AS country_mismatch
  FROM g LEFT JOIN contributors c ON c.id = g.user_id
)
SELECT user_id, ip_address, ip_country_code, vpn, bot_status, occurrences, first_seen, last_seen,
  recency, country_mismatch, recency = 'Recent' AND bot_status AS recent_bot,
  CASE WHEN home IN ('AE','AT','AU','BE','CA','CH','DE','DK','ES','FI','FR','GB','UK','IE','JP','LI','NL','NO','SA','SE','US')
        AND ip_country_code IN ('UA','BR','BY','CY','EG','IN','MA','MD','NG','PL','RO','RU','TH','VN')
       THEN 'Take5-Fail' ELSE '' END AS fail,
  CASE WHEN ip_address IS NULL OR country_mismatch <> 'OK' OR ip_country_code = 'PH' OR home = 'PH'
       THEN 'Take5-NeedsReview' ELSE '' END AS review,
  CASE WHEN ip_address IS NULL THEN 'no IP'
       WHEN country_mismatch <> 'OK' THEN ip_country_code || '/' || home
       WHEN ip_country_code = 'PH' OR home = 'PH' THEN 'from PH' ELSE '' END AS review_reason
FROM h
"""

SHARED_IP_PAIRS_SQL = f"""
WITH l AS (SELECT DISTINCT user_id, ip_address FROM ({ENRICHED_LOGINS_SQL})),
live AS (SELECT * FROM l WHERE user_id IN (SELECT id FROM contributors WHERE status IN
  ('ACTIVE','EXPRESS_ACTIVE','CONTRACT_PENDING','APPLICATION_RECEIVED','EXPRESS_QUALIFYING','STAGED',
   'IN_ACTIVATION_QUEUE','PAYONEER_SETUP'))),
term AS (SELECT DISTINCT user_id, ip_address FROM activity_log
  WHERE user_id IN (SELECT id FROM contributors WHERE termination_reason = 'MALICIOUSNESS'))
SELECT DISTINCT l.ip_address, l.user_id, o.user_id AS matched_user_id, 'NOT TERMINATED' AS matched_status
FROM l JOIN live o ON o.ip_address = l.ip_address AND o.user_id <> l.user_id
UNION ALL
SELECT DISTINCT l.ip_address, l.user_id, o.user_id, 'TERMINATED'
FROM l JOIN term o ON o.ip_address = l.ip_address AND o.user_id <> l.user_id
"""

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH p AS (
  SELECT user_id, id, login_at, latitude, longitude,
         lag(id) OVER w AS prev_id, lag(login_at) OVER w AS prev_at,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM ({IP_CURRENT_SQL})
  WHERE user_id IS NOT NULL AND login_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY login_at, id)
), d AS (
  SELECT user_id, id, prev_id,
    2 * 3961 * asin(sqrt(pow(sin(radians((latitude - plat) / 2)), 2)
      + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians((longitude - plon) / 2)), 2))) * 1.60934
      AS distance_km,
    (epoch_us(login_at) - epoch_us(prev_at)) / 3600000000.0 AS hours
  FROM p WHERE prev_id IS NOT NULL
)
SELECT * FROM d WHERE distance_km > 500 AND (hours = 0 OR distance_km / hours > 900)
"""

FRAUD_SCORE_HISTOGRAM_SQL = f"""
SELECT vpn, CASE WHEN fraud_score IS NULL THEN NULL WHEN fraud_score < 0 THEN 0
  WHEN fraud_score >= 100 THEN 11 ELSE CAST(floor(fraud_score / 10) AS INTEGER) + 1 END AS bucket,
  COUNT(*) AS logins
FROM ({IP_CURRENT_SQL}) GROUP BY ALL
"""

TOP_LOGIN_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY logins DESC, ip_address) AS INTEGER) AS rank, *
FROM (SELECT ip_address, COUNT(*) AS logins, COUNT(DISTINCT user_id) AS users
      FROM activity_log WHERE type = 'LOGIN' AND ip_address IS NOT NULL GROUP BY 1)
ORDER BY logins DESC, ip_address LIMIT 50
"""

LOGIN_IP_LIST_SQL = """
SELECT user_id, array_to_string(list_sort(list(DISTINCT ip_address)), ', ') AS ips,
       COUNT(DISTINCT ip_address) AS ip_count,
       bool_or(COALESCE(login_result <> 'SUCCESS', FALSE)) AS any_failure
FROM activity_log WHERE type = 'LOGIN' AND user_id IS NOT NULL AND ip_address IS NOT NULL
GROUP BY user_id
"""

DAILY_LOGIN_FUNNEL_SQL = """
WITH span AS (SELECT CAST(MIN(date_created) AS DATE) lo, CAST(MAX(date_created) AS DATE) hi FROM activity_log),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
d AS (
  SELECT CAST(date_created AS DATE) AS day, COUNT(*) AS logins,
         COUNT(*) FILTER (WHERE login_result IS NULL OR login_result <> 'SUCCESS') AS failures,
         COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT ip_address) AS ips
  FROM activity_log WHERE type = 'LOGIN' GROUP BY 1
)
SELECT days.day, COALESCE(logins, 0) AS logins, COALESCE(failures, 0) AS failures,
       COALESCE(users, 0) AS users, COALESCE(ips, 0) AS ips
FROM days LEFT JOIN d ON d.day = days.day
"""


# --- rater IP checks -----------------------------------------------------------------

IP_CHECK_COLUMNS = ["ip", "created_at", "rater_id", "rater_email", "vendor", "locale", "status",
                    "user_id"]


def parse_ip_checks(raw: DataFrame, contributors: DataFrame) -> DataFrame:
    """Rater IP checks with the text stamp parsed and the rater matched to a
    contributor by e-mail (trimmed, case-insensitive; NULL when unmatched)."""
    emails = (contributors.where(F.col("email").isNotNull())
              .select(F.lower(F.trim("email")).alias("email_key"), F.col("id").alias("user_id"))
              .groupBy("email_key").agg(F.min("user_id").alias("user_id")))
    return (raw.withColumn("created_at", parse_slash_stamp("created"))
            .withColumn("email_key", F.lower(F.trim("rater_email")))
            .join(emails, on="email_key", how="left")
            .select(*IP_CHECK_COLUMNS))


def ingest_ip_checks(spark: SparkSession, raw: DataFrame, contributors: DataFrame,
                     target: str) -> DataFrame:
    """Append parsed checks strictly newer than the target's latest ``created_at``
    (an empty target loads everything; late or tied rows are not loaded)."""
    from crewlens.sources.loads import append_into

    return append_into(spark, target, parse_ip_checks(raw, contributors), "created_at")
