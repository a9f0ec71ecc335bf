"""Data quality reports on rejected rows, dropped duplicates and referential integrity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    equal_null,
    exists,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.feeds import (
    ACCOUNTS,
    CASH,
    CUSTOMERS,
    FEEDS,
    LINEAGE_COLUMNS,
    PRICES,
    SECURITIES,
    TRADES,
    Feed,
)
from tallyhouse.functions import alias_columns
from tallyhouse.operators import union_all
from tallyhouse.operators.dedup import dedup_latest
from tallyhouse.operators.groups import aggregate_for_skew_join
from tallyhouse.operators.quality import is_valid
from tallyhouse.plans.inputs import valid
from tallyhouse.session import checkpoint
from tallyhouse.sources.history import read_history
from tallyhouse.warehouse.cleansing import (
    CLEANSERS,
    DAILY_BATCH_KEY,
    cleanse,
    standardise_and_validate,
)

# Maps each feed with foreign keys to the master feeds it references.
_MASTER_FEEDS = {
    ACCOUNTS: (CUSTOMERS,),
    TRADES: (ACCOUNTS, SECURITIES),
    CASH: (ACCOUNTS,),
    PRICES: (SECURITIES,),
}


def quality_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all thirty rules on every deduplicated row, exposing failures masked by the first rejection reason."""

    def score_rules(feed: Feed) -> DataFrame:
        rule_metrics = (
            struct(
                *alias_columns(
                    feed=lit(feed.history),
                    rule=lit(reason),
                    rule_order=lit(order),
                    passed=count_if(condition),
                    failed=count_if(~condition),
                    undecided=count_if(condition.isNull()),
                    named=count_if(col("rejection_reason") == reason),
                )
            )
            for order, (reason, condition) in enumerate(
                CLEANSERS[feed].rules().items(), start=1
            )
        )
        cleansed = cleanse(read_history(spark, data_dir, feed), feed)
        return cleansed.agg(array(*rule_metrics).alias("scores")).select(
            inline("scores")
        )

    return union_all(score_rules(feed) for feed in FEEDS)


def daily_reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per feed, load date and reason, with their share of that day's deduplicated batch."""
    reason = when(~is_valid(), coalesce("rejection_reason", lit("NO_REASON")))
    outcomes = union_all(
        cleanse(read_history(spark, data_dir, feed), feed, DAILY_BATCH_KEY).select(
            lit(feed.history).alias("feed"), "load_date", reason.alias("reason")
        )
        for feed in FEEDS
    )
    return (
        outcomes.groupBy("feed", "load_date", "reason")
        .agg(count("*").alias("rejected"))
        .withColumn(
            "batch_rows",
            F.sum("rejected").over(Window.partitionBy("feed", "load_date")),
        )
        .filter(isnotnull("reason"))
        .withColumn("reject_rate", col("rejected") / col("batch_rows"))
    )


def duplicate_key_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs dropped because a newer ID has the same natural key (tax ID, account number, ISIN, payment or quote)."""

    def get_dedup_candidates(feed: Feed) -> DataFrame:
        latest_rows = standardise_and_validate(
            dedup_latest(read_history(spark, data_dir, feed), [feed.key]), feed
        )
        natural_key = array(
            *(column.cast("string") for column in CLEANSERS[feed].record_key())
        )
        return latest_rows.select(
            *alias_columns(
                feed=lit(feed.history), record=natural_key, id=col(feed.key)
            ),
            "dq_status",
            "updated_at",
            *LINEAGE_COLUMNS,
        )

    candidates = checkpoint(
        union_all(
            get_dedup_candidates(feed) for feed in FEEDS if CLEANSERS[feed].same_record
        )
    )
    version = struct("updated_at", *LINEAGE_COLUMNS, "id", "dq_status")
    duplicate_keys = aggregate_for_skew_join(
        candidates, ["feed", "record"], kept=F.max(version), ids=count("*")
    ).filter(col("ids") > 1)
    return (
        candidates.join(duplicate_keys, ["feed", "record"])
        .filter(~equal_null("id", "kept.id"))
        .select(
            "feed",
            *LINEAGE_COLUMNS,
            *alias_columns(
                dropped_id=col("id"),
                kept_id=col("kept.id"),
                dropped_status=col("dq_status"),
                kept_status=col("kept.dq_status"),
            ),
        )
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in valid rows with no valid master record, and report whether one was ever received."""

    def get_foreign_keys(feed: Feed) -> DataFrame:
        foreign_keys = (
            struct(
                *alias_columns(
                    relation=lit(f"{feed.history}.{master.key}"),
                    master=lit(master.name),
                    id=col(master.key),
                )
            )
            for master in _MASTER_FEEDS[feed]
        )
        return valid(spark, data_dir, feed).select(inline(array(*foreign_keys)))

    def read_master_ids(reader) -> DataFrame:
        return union_all(
            reader(spark, data_dir, master).select(
                *alias_columns(master=lit(master.name), id=col(master.key))
            )
            for master in (CUSTOMERS, ACCOUNTS, SECURITIES)
        )

    received_ids = (
        read_master_ids(read_history).distinct().withColumn("cause", lit("NOT_VALID"))
    )
    return (
        union_all(get_foreign_keys(feed) for feed in _MASTER_FEEDS)
        .filter(isnotnull("id"))
        .groupBy("relation", "master", "id")
        .agg(count("*").alias("referring_rows"))
        .join(read_master_ids(valid), ["master", "id"], "left_anti")
        .join(received_ids, ["master", "id"], "left")
        .fillna({"cause": "NEVER_DELIVERED"})
        .select("relation", col("id").alias("missing_id"), "referring_rows", "cause")
    )


def rejected_trade_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rejected trade's first rejection and the date of its next valid version, if any."""
    daily_versions = cleanse(
        read_history(spark, data_dir, TRADES).filter(isnotnull("trade_id")),
        TRADES,
        DAILY_BATCH_KEY,
    )
    rejected_date = when(~is_valid(), col("load_date"))
    first_rejected_date = col("first_rejected_date")
    recovered_date = array_min(
        F.filter("valid_days", lambda day: day > first_rejected_date)
    )
    return (
        daily_versions.groupBy("trade_id")
        .agg(
            *alias_columns(
                first_rejected_date=F.min(rejected_date),
                first_reason=min_by("rejection_reason", rejected_date),
                times_rejected=count(rejected_date),
                valid_days=collect_list(when(is_valid(), col("load_date"))),
            )
        )
        .filter(col("times_rejected") > 0)
        .withColumns(
            {
                "valid_before": exists(
                    "valid_days", lambda day: day < first_rejected_date
                ),
                "recovered_date": recovered_date,
                "days_to_recover": datediff(recovered_date, first_rejected_date),
            }
        )
        .drop("valid_days")
    )
