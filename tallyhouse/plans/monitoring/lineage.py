"""Lineage and reconciliation reports that track the source, load time and outcome of every ingested row."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    equal_null,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tallyhouse.feeds import ACCOUNTS, CASH, FEEDS, LINEAGE_COLUMNS, PRICES, TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.cleaning import UNKNOWN, fill_defaults
from tallyhouse.functions.dates import to_calendar_date, timestamp
from tallyhouse.functions.hashing import version_fingerprint
from tallyhouse.operators import union_all
from tallyhouse.operators.dedup import dedup_latest, first_per_key
from tallyhouse.operators.merge import INSERT, UPDATE, merge_upsert, diff_snapshots
from tallyhouse.operators.quality import is_valid
from tallyhouse.operators.versions import OPENED, UNCHANGED
from tallyhouse.plans.inputs import open_warehouse, valid
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.history import read_history
from tallyhouse.sources.tables import create_empty_dataframe
from tallyhouse.warehouse.cleansing import get_valid_rows
from tallyhouse.warehouse.dimensions import (
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    DIM_SECURITY,
    DIMENSIONS,
    Dimension,
)
from tallyhouse.warehouse.facts import FACTS, Fact, fact_table
from tallyhouse.warehouse.replay import (
    replay_fact,
    flag_replay_inserts,
    compute_replay_outcomes,
    compute_replay_versions,
)

_BUSINESS_DATE_COLUMNS = {
    TRADES: "trade_date",
    CASH: "transaction_date",
    PRICES: "price_date",
}

# Attributes that do not trigger a new SCD2 version, but that users expect to be current.
_DRIFT_ATTRIBUTES = {
    DIM_CUSTOMER: ("risk_profile", "kyc_status", "phone_number"),
    DIM_ACCOUNT: ("account_type", "advisor_code"),
    DIM_SECURITY: ("security_symbol", "security_name", "asset_class"),
}


def _running_total(daily_count: Column, partition_column: str) -> Column:
    """Return the running total of `daily_count`, given one row per `partition_column` value and load date."""
    return F.sum(daily_count).over(
        Window.partitionBy(partition_column).orderBy("load_date")
    )


def _count_received_per_day(history: DataFrame) -> DataFrame:
    return history.groupBy("load_date").agg(count("*").alias("received"))


def loaded_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's loaded rows, skipped rows and rows that are still the latest version of their ID."""
    rows = union_all(
        read_history(spark, data_dir, feed).select(
            *alias_columns(feed=lit(feed.history), id=col(feed.key)),
            "updated_at",
            "load_timestamp",
            *LINEAGE_COLUMNS,
        )
        for feed in FEEDS
    )
    file_key = ["feed", "source_file_name"]
    file_stats = (
        rows.select(
            *file_key,
            "file_row_number",
            "load_timestamp",
            isnull("id").alias("lacks_id"),
        )
        .distinct()
        .groupBy(*file_key)
        .agg(
            *alias_columns(
                loaded_at=F.min("load_timestamp"),
                rows_loaded=count("*"),
                rows_skipped=F.max("file_row_number")
                - F.min("file_row_number")
                + 1
                - count("*"),
                rows_without_id=count_if("lacks_id"),
            )
        )
    )
    latest_rows = dedup_latest(rows.filter(isnotnull("id")), ["id", "feed"])
    current_counts = latest_rows.groupBy(*file_key).agg(
        count("*").alias("rows_current")
    )
    return file_stats.join(current_counts, file_key, "left").fillna({"rows_current": 0})


def bronze_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trade upsert and count the inserted, updated and ignored rows per load date.

    `went_back` counts out-of-order updates, where an older version overwrote a newer one.
    """
    history = read_history(spark, data_dir, TRADES)
    batches = dedup_latest(history, [TRADES.key, "load_date"])
    change_type = col("change_type")
    outcomes = (
        merge_upsert(
            create_empty_dataframe(spark, TRADES.fields),
            batches,
            TRADES.key,
            version_fingerprint(),
        )
        .groupBy("load_date")
        .agg(
            *alias_columns(
                feed=first(lit(TRADES.history)),
                kept=count("*"),
                inserted=count_if(change_type == INSERT),
                updated=count_if(change_type == UPDATE),
                ignored=count_if(change_type.isNull()),
                went_back=count_if(
                    col("updated_at") < col("replaced_fingerprint.updated_at")
                ),
            )
        )
    )
    daily_counts = _count_received_per_day(history).join(outcomes, "load_date")
    return daily_counts.select(
        "load_date",
        "received",
        (col("received") - col("kept")).alias("duplicates"),
        "inserted",
        "updated",
        "ignored",
        "went_back",
        _running_total(col("inserted"), "feed").alias("table_rows"),
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile received trade and cash row counts with their load outcomes, per load date.

    `inserted` is counted from the fact tables in `warehouse_dir`, which are not modified, or otherwise from
    a load into a temporary directory. The query fails if the fact and cleansing counts do not reconcile.
    """
    warehouse = open_warehouse(spark, warehouse_dir)

    def count_outcomes(fact: Fact) -> DataFrame:
        history = read_history(spark, data_dir, fact.feed)
        is_already_stored = is_valid() & ~col("is_new")
        cleansing_counts = (
            flag_replay_inserts(fact, history, with_rejected=True)
            .groupBy("load_date")
            .agg(
                *alias_columns(
                    kept=count("*"),
                    rejected=count_if(~is_valid()),
                    already_stored=count_if(is_already_stored),
                )
            )
        )
        table = (
            fact_table(warehouse, fact)
            if warehouse_dir
            else replay_fact(warehouse, fact, history, clustered=False)
        )
        insert_counts = (
            table.read().groupBy("load_date").agg(count("*").alias("inserted"))
        )
        daily_counts = (
            _count_received_per_day(history)
            .join(cleansing_counts, "load_date", "left")
            .join(insert_counts, "load_date", "left")
        )
        return daily_counts.fillna(0).withColumns(
            {
                "feed": lit(fact.feed.history),
                "duplicates": col("received") - col("kept"),
            }
        )

    return require_balanced(
        union_all(run_in_parallel(spark, count_outcomes, FACTS))
    ).select(
        "feed",
        "load_date",
        "received",
        "duplicates",
        "rejected",
        "already_stored",
        "inserted",
        _running_total(col("inserted"), "feed").alias("fact_rows"),
    )


def require_balanced(daily_counts: DataFrame) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that each day's outcome counts sum to `received`."""
    outcome_total = (
        col("duplicates") + col("rejected") + col("already_stored") + col("inserted")
    )
    message = concat_ws(
        " ",
        lit("Row counts do not add up for"),
        "feed",
        col("load_date").cast("string"),
    )
    return daily_counts.filter(
        assert_true(outcome_total == col("received"), message).isNull()
    )


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from business date to first load for trades, cash movements and prices."""
    arrivals = union_all(
        read_history(spark, data_dir, feed).select(
            *alias_columns(
                feed=lit(feed.history),
                id=col(feed.key),
                lag_days=datediff("load_date", to_calendar_date(business_date)),
            ),
            "load_timestamp",
            *LINEAGE_COLUMNS,
        )
        for feed, business_date in _BUSINESS_DATE_COLUMNS.items()
    )
    first_arrivals = first_per_key(
        arrivals.filter(isnotnull("id")),
        ["id", "feed"],
        ["load_timestamp", *LINEAGE_COLUMNS],
    )
    lag_counts = (
        first_arrivals.filter(isnotnull("lag_days"))
        .groupBy("feed", "lag_days")
        .agg(count("*").alias("records"))
    )
    feed_window = Window.partitionBy("feed")
    return lag_counts.withColumn(
        "cumulative_share",
        F.sum("records").over(feed_window.orderBy("lag_days"))
        / F.sum("records").over(feed_window),
    )


def account_table_changes(
    spark: SparkSession, data_dir: str, since: date = date(2024, 4, 1)
) -> DataFrame:
    """Return the inserts, updates and deletes made to the valid accounts by loads on or after `since`."""
    history = read_history(spark, data_dir, ACCOUNTS)
    before, after = (
        get_valid_rows(rows, ACCOUNTS).filter(isnotnull(ACCOUNTS.key))
        for rows in (history.filter(col("load_timestamp") < timestamp(since)), history)
    )
    return diff_snapshots(
        before, after, ACCOUNTS.key, list(ACCOUNTS.fields)[1:]
    ).select(
        ACCOUNTS.key,
        "change_type",
        *alias_columns(
            changed_fields=array_join("changed_fields", ","),
            old_status=col("old.account_status"),
            new_status=col("new.account_status"),
            old_updated_at=col("old.updated_at"),
            new_updated_at=col("new.updated_at"),
        ),
    )


def dimension_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted and expired versions, unchanged rows and current rows per dimension and load date."""
    outcomes = union_all(
        compute_replay_outcomes(
            dimension, read_history(spark, data_dir, dimension.feed)
        ).select(
            lit(dimension.name).alias("dimension"), "load_date", "outcome", "replaces"
        )
        for dimension in DIMENSIONS
    )
    daily_counts = outcomes.groupBy("dimension", "load_date").agg(
        *alias_columns(
            processed=count("*"),
            inserted=count_if(col("outcome") == OPENED),
            expired=count_if("replaces"),
            unchanged=count_if(col("outcome") == UNCHANGED),
        )
    )
    return daily_counts.withColumn(
        "current_rows", _running_total(col("inserted") - col("expired"), "dimension")
    )


def dimension_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current dimension values that are stale because the source change did not trigger a new version."""

    def build_comparisons(dimension: Dimension) -> DataFrame:
        current = compute_replay_versions(
            dimension, read_history(spark, data_dir, dimension.feed)
        ).filter("is_current")
        latest = valid(spark, data_dir, dimension.feed).withColumns(
            fill_defaults(dimension.defaults)
        )
        value_pairs = (
            struct(
                *alias_columns(
                    attribute=lit(name),
                    stored_value=col(f"stored.{name}"),
                    latest_value=col(f"latest.{name}"),
                )
            )
            for name in _DRIFT_ATTRIBUTES[dimension]
        )
        return (
            current.alias("stored")
            .join(latest.alias("latest"), dimension.key)
            .select(
                *alias_columns(
                    dimension=lit(dimension.name), business_id=col(dimension.key)
                ),
                inline(array(*value_pairs)),
                "effective_start_date",
            )
        )

    comparisons = union_all(build_comparisons(dimension) for dimension in DIMENSIONS)
    return comparisons.filter(
        (col("business_id") != UNKNOWN) & ~equal_null("stored_value", "latest_value")
    )
