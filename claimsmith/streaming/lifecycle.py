"""Claims followed from first notice to last payment, and notices that no claim answered in time.

Notices and payments name no claim themselves: link feeds do, and the earliest link of a notice or payment
counts.  A link can land before or after either side, and an earlier one can still replace a later one.
Both tables here follow all feeds involved (see :mod:`claimsmith.streaming.followed`), so a
late link or claim corrects exactly the rows it concerns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.dedup import first_arrival, require
from claimsmith.plans.cleaning import clean, conform
from claimsmith.sources.feeds import ARRIVAL, FEEDS
from claimsmith.streaming.followed import FollowedTable, Landed
from claimsmith.streaming.store import Warehouse, new_run_root

#: The link feed of notices and of payments.
LINKS = {"fnol": "notice_claim_feed", "payments": "payment_claim_feed"}
#: How long a notice may wait for its claim.
DAYS_TO_ANSWER = 30
DAY_MICROS = 24 * 60 * 60 * 1_000_000


def _claim_rows(landed: Landed, claims: DataFrame) -> DataFrame:
    return require(landed("claim_feed"), FEEDS["claims"].required).join(claims, "claim_id", "left_semi")


def _first_links(landed: Landed, feed: str, records: DataFrame) -> DataFrame:
    """The earliest complete link row of each of the given notices or payments."""
    key = FEEDS[feed].key
    rows = require(landed(LINKS[feed]).select(key, "claim_id", *ARRIVAL), [key, "claim_id"])
    return first_arrival(rows.join(records, key, "left_semi"), key)


def _cleaned(landed: Landed, feed: str, records: DataFrame) -> DataFrame:
    return clean(landed(FEEDS[feed].table).join(records, FEEDS[feed].key, "left_semi"), feed, keep_arrival=True)


def _records_of(landed: Landed, feed: str, claims: DataFrame) -> DataFrame:
    """Cleaned notices or payments with their claim, for all that any link ever tied to the given claims."""
    key = FEEDS[feed].key
    records = landed(LINKS[feed]).join(claims, "claim_id", "left_semi").select(key)
    links = _first_links(landed, feed, records).select(key, "claim_id")
    return _cleaned(landed, feed, records).join(links, key)


def touched_claims(batch: DataFrame, landed: Landed) -> DataFrame:
    """Claims that new rows name, and claims that any link ties to a new notice, payment or link."""
    claims = batch.select("claim_id")
    for feed, links in LINKS.items():
        key = FEEDS[feed].key
        claims = claims.unionByName(landed(links).join(batch.select(key), key, "left_semi").select("claim_id"))
    return claims


def lifecycles(claims: DataFrame, landed: Landed) -> DataFrame:
    """One row per cleaned claim among ``claims(claim_id)``: when it was noticed, landed, settled and paid, and what is open."""
    arrival = F.struct(*ARRIVAL)
    states = conform(_claim_rows(landed, claims), "claims", keep_arrival=True).groupBy("claim_id").agg(
        F.min_by("claim_date_clean", arrival).alias("loss_date"),
        F.min("file_time").alias("landed_at"),
        F.min(F.when(F.col("claim_status") == "SETTLED", F.col("file_time"))).alias("settled_at"),
        F.max_by("claim_status", arrival).alias("current_status"),
        F.max_by("claim_amount_clean", arrival).alias("current_amount"))
    notices = _records_of(landed, "fnol", claims).groupBy("claim_id").agg(
        F.min("event_time_clean").alias("first_event_time"), F.count(F.lit(1)).alias("notices"))
    payments = _records_of(landed, "payments", claims).groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_clean").alias("paid"),
        F.min("file_time").alias("first_paid_at"), F.max("file_time").alias("last_paid_at"))
    paid = F.coalesce("paid", F.lit(0)).cast("decimal(20,2)")
    return states.join(notices, "claim_id", "left").join(payments, "claim_id", "left").select(
        "claim_id", "loss_date", "first_event_time", "landed_at", "settled_at", "current_status", "current_amount",
        F.coalesce("notices", F.lit(0)).alias("notices"), F.coalesce("payments", F.lit(0)).alias("payments"),
        paid.alias("paid"), "first_paid_at", "last_paid_at",
        (F.col("current_amount") - paid).cast("decimal(21,2)").alias("outstanding"))


def lifecycle_table(warehouse: Warehouse, source: str) -> FollowedTable:
    return FollowedTable(
        warehouse, "claim_lifecycle", "claim_id", source, ["claim_feed", "fnol_feed", "payment_feed", *LINKS.values()],
        ["claim_id", "event_id", "payment_id"], touched_claims, lifecycles)


def touched_notices(batch: DataFrame, landed: Landed) -> DataFrame:
    """New notices, notices with a new link, and notices linked to a claim that new rows name."""
    linked = landed(LINKS["fnol"]).join(batch.select("claim_id"), "claim_id", "left_semi")
    return batch.select("event_id").unionByName(linked.select("event_id"))


def answers(notices: DataFrame, landed: Landed) -> DataFrame:
    """Cleaned notices among ``notices(event_id)`` with their claim and the moment both claim and link had landed."""
    links = _first_links(landed, "fnol", notices).select("event_id", "claim_id", F.col("file_time").alias("_linked_at"))
    claims = _claim_rows(landed, links.select("claim_id")).groupBy("claim_id").agg(F.min("file_time").alias("_landed_at"))
    answered = F.when(F.col("_landed_at").isNotNull(), F.greatest("_linked_at", "_landed_at"))
    return (
        _cleaned(landed, "fnol", notices).select("event_id", "event_type", F.col("file_time").alias("noticed_at"))
        .join(links, "event_id", "left").join(claims, "claim_id", "left")
        .select("event_id", "event_type", "noticed_at", "claim_id", answered.alias("answered_at"))
    )


def notice_table(warehouse: Warehouse, source: str) -> FollowedTable:
    return FollowedTable(
        warehouse, "notice_answers", "event_id", source, ["fnol_feed", "notice_claim_feed", "claim_feed"],
        ["claim_id", "event_id"], touched_notices, answers)


def unanswered(table: FollowedTable) -> DataFrame:
    """Notices whose deadline has passed without a claim, as of the latest arrival; late answers are filled in."""
    deadline = F.timestamp_micros(F.unix_micros("noticed_at") + DAYS_TO_ANSWER * DAY_MICROS)
    rows = table.read().select("event_id", "event_type", "noticed_at", deadline.alias("deadline"), "claim_id", "answered_at")
    late = F.col("answered_at").isNull() | (F.col("answered_at") > F.col("deadline"))
    return rows.filter(late).join(F.broadcast(table.clock()), F.col("deadline") < F.col("latest")).drop("latest")


def claim_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Every claim from first notice to last payment, stored and kept current claim by claim."""
    table = lifecycle_table(Warehouse(spark, new_run_root(spark, "lifecycle")), root)
    table.run()
    return table.read()


def streaming_unanswered_notices(spark: SparkSession, root: str) -> DataFrame:
    """First notices that no claim followed within 30 days, from streams of notices, links and claims."""
    table = notice_table(Warehouse(spark, new_run_root(spark, "notices")), root)
    table.run()
    return unanswered(table)
