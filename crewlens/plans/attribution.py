"""Campaign attribution: sign-up events labelled by campaign, acquisition
channel per contributor, and ready or invoicing contributors by campaign.

Sign-up events come from a product-analytics feed with epoch-second times,
one row per event: ``user_id, time, event_name, campaign``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.dates import epoch_seconds_to_date, ts_literal
from crewlens.plans.common import STAFF_STATUSES, WORKING_STATUSES
from crewlens.sources.tables import Tables

SIGNUP_EVENT = "VerifyEmailSuccess"
TRACKED, OTHER, NONE = "tracked", "other", "none"


def signup_attribution(events: DataFrame, tracked_campaigns, event_name: str = SIGNUP_EVENT
                       ) -> DataFrame:
    """E-mail verification events dated from epoch seconds, labelled as a
    tracked campaign, another campaign, or none."""
    campaign = F.col("campaign")
    source = (F.when(campaign.isin(*tracked_campaigns), F.lit(TRACKED))
              .when(campaign.isNotNull(), F.lit(OTHER)).otherwise(F.lit(NONE)))
    return (events.where(F.col("event_name") == event_name)
            .select("user_id", epoch_seconds_to_date("time").alias("signup_date"),
                    "campaign", source.alias("campaign_source")))


def acquisition_channel(signups: DataFrame, pattern: str, since: dt.date | None = None
                        ) -> DataFrame:
    """Distinct (user, channel): 'digital' when the campaign matches the LIKE
    ``pattern`` ('_' matches any character), else 'organic'.  A contributor
    with several sign-ups can have both."""
    rows = signups if since is None else signups.where(F.col("signup_date") >= F.lit(since))
    channel = F.when(F.col("campaign").like(pattern), "digital").otherwise("organic")
    return rows.select("user_id", channel.alias("channel")).distinct()


def _label(signups: DataFrame) -> DataFrame:
    return signups.select(F.col("user_id"), F.col("campaign_source"))


def _tracked_label() -> F.Column:
    return F.when(F.col("campaign_source") == TRACKED, "tracked").otherwise("not tracked")


def ready_by_campaign(lifecycle: DataFrame, signups: DataFrame, projects: DataFrame) -> DataFrame:
    """Ready-to-contribute funnel rows on the listed projects, one per sign-up
    event of the contributor (not de-duplicated), labelled tracked or not."""
    listed = projects.select(F.col("id").alias("project_id"))
    ready = lifecycle.where(F.col("ready_to_contribute") == 1).join(listed, on="project_id", how="left_semi")
    return (ready.join(_label(signups), on="user_id", how="left")
            .select("registration_date", _tracked_label().alias("campaign_label"), "user_id",
                    "project_id"))


def invoiced_by_campaign(lines: DataFrame, contributors: DataFrame, signups: DataFrame,
                         since: dt.datetime) -> DataFrame:
    """Distinct invoice, project, contributor, campaign label and invoice period
    for non-staff contributors invoicing any project since ``since``."""
    staff_free = contributors.where(~F.col("status").isin(*STAFF_STATUSES)).select(
        F.col("id").alias("user_id"))
    rows = (lines.where((F.col("requested_at") >= ts_literal(since)) & F.col("project_id").isNotNull())
            .join(staff_free, on="user_id", how="left_semi")
            .join(_label(signups), on="user_id", how="left"))
    return rows.select("invoice_id", "project_id", "user_id",
                       _tracked_label().alias("campaign_label"),
                       F.col("invoice_start_date").alias("invoice_period")).distinct()


def campaign_return(contributors: DataFrame, memberships: DataFrame, invoices: DataFrame) -> DataFrame:
    """What each sign-up campaign brought: contributors signed up, ready to work and paid, and the amount paid.

    Invoices count if they are paid and their week began on or after the day of the sign-up.
    Contributors without a campaign form a group.
    """
    people = contributors.where(~F.col("status").isin(*STAFF_STATUSES)).select(
        F.col("id").alias("user_id"), "campaign_id", F.col("status").isin(*WORKING_STATUSES).alias("works"),
        F.to_date("date_created").alias("signed_up"))
    active = (memberships.where(F.col("status") == "ACTIVE").select("user_id").distinct()
              .withColumn("active", F.lit(True)))
    paid = (invoices.where(F.col("status") == "PAID").select("user_id", "start_date", "amount_paid")
            .join(people.select("user_id", "signed_up"), "user_id").where("start_date >= signed_up")
            .groupBy("user_id").agg(F.sum(F.coalesce("amount_paid", F.lit(0))).alias("amount")))
    return (people.join(active, "user_id", "left").join(paid, "user_id", "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("signups"), F.count_if(F.col("works") & F.col("active")).alias("ready_contributors"),
        F.count("amount").alias("paid_contributors"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount_paid")))


def campaign_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return campaign_return(t.contributors, t.memberships, t.invoices)


CAMPAIGN_RETURN_SQL = """
WITH c AS (
  SELECT *, status IN ('ACTIVE', 'EXPRESS_ACTIVE') AND id IN (SELECT user_id FROM memberships WHERE status = 'ACTIVE') AS ready
  FROM contributors WHERE status NOT IN ('INTERNAL', 'PARTNER')
), i AS (
  SELECT c.id, SUM(COALESCE(i.amount_paid, 0)) AS amount FROM c JOIN invoices i ON i.user_id = c.id
  WHERE i.status = 'PAID' AND i.start_date >= CAST(c.date_created AS DATE) GROUP BY 1
)
SELECT campaign_id, COUNT(*) AS signups, COUNT(*) FILTER (ready) AS ready_contributors,
       COUNT(i.id) AS paid_contributors, COALESCE(SUM(i.amount), 0) AS amount_paid
FROM c LEFT JOIN i USING (id) GROUP BY campaign_id
"""
