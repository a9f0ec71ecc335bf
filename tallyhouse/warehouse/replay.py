"""Build tables directly from a feed's delivery history, treating each load date as one batch.

Used for the initial warehouse backfill. All dates are processed in a single pass. Each table has a ledger of
processed source rows, so later replays load only unprocessed rows, regardless of their load dates.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
)

from tallyhouse.feeds import PRICES, Feed
from tallyhouse.functions import alias_columns
from tallyhouse.functions.cleaning import fill_defaults, unknown_as_null
from tallyhouse.operators.dedup import dedup_latest
from tallyhouse.operators.merge import mark_new
from tallyhouse.operators.quality import is_valid
from tallyhouse.operators.versions import OPENED
from tallyhouse.session import run_in_parallel, materialise
from tallyhouse.sources.tables import Table, create_empty_dataframe
from tallyhouse.warehouse.cleansing import (
    CLEANSERS,
    DAILY_BATCH_KEY,
    cleanse,
    standardise_and_validate,
)
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.dimensions import (
    Dimension,
    dimension_table,
    load_dimension,
    compute_merge_outcomes,
)
from tallyhouse.warehouse.facts import FACT_TRADE, Fact, fact_table, load_fact
from tallyhouse.warehouse.positions import load_positions
from tallyhouse.warehouse.silver import load_silver, silver_table

# Each ledger row holds a bitmap covering 64 consecutive rows of a source file.
_LEDGER_KEY = ["load_date", "source_file_name", "word"]
_LEDGER_COLUMNS = {
    "load_date": "date",
    "source_file_name": "string",
    "word": "bigint",
    "bits": "bigint",
    "run_id": "string",
}

# Approximate row count at which a key is considered hot. Keys beyond the top 1000 each have under 0.1% of all rows.
_HOT_KEY_MIN_ROWS = 10_000
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.001


def cleanse_daily(
    history: DataFrame, target: Dimension | Fact, by_id: bool = False
) -> DataFrame:
    """Cleanse each load date independently, treating UNKNOWN IDs as null if `target` does.

    `by_id` repartitions by ID for feeds that deduplicate on ID alone. Rows are validated before the shuffle,
    so only the columns that the caller reads are shuffled.
    """
    feed = target.feed
    if target.unknown_is_null:
        history = history.withColumn(feed.key, unknown_as_null(feed.key))
    if by_id and not CLEANSERS[feed].same_record:
        return dedup_latest(
            _repartition_by_id(standardise_and_validate(history, feed), feed),
            [feed.key, *DAILY_BATCH_KEY],
        )
    return cleanse(history, feed, DAILY_BATCH_KEY)


def get_valid_batches(history: DataFrame, target: Dimension | Fact) -> DataFrame:
    """Return the valid rows for each load date."""
    return cleanse_daily(history, target).filter(is_valid())


def replay_dimension(
    warehouse: Warehouse, dimension: Dimension, history: DataFrame
) -> Table:
    """Load unprocessed rows from `history` into the dimension table.

    Existing versions are not reordered, so late-arriving rows take effect at the table's load watermark.
    """
    table = dimension_table(warehouse, dimension)
    run = Run()
    batches = _get_pending_batches(warehouse, dimension, table, history, run)
    if table.commits():
        batches = batches.withColumn(
            "load_date", greatest("load_date", _get_load_watermark(table))
        )
    load_dimension(warehouse, dimension, batches, run)
    return table


def replay_fact(
    warehouse: Warehouse, fact: Fact, history: DataFrame, clustered: bool = True
) -> Table:
    """Load unprocessed rows from `history` into the fact table. Its dimensions must be replayed first."""
    table = fact_table(warehouse, fact, clustered)
    run = Run()
    load_fact(
        warehouse,
        fact,
        _get_pending_batches(warehouse, fact, table, history, run),
        run,
        clustered,
    )
    return table


def replay_with_dimensions(
    warehouse: Warehouse, fact: Fact, get_history: Callable[[Feed], DataFrame]
) -> Table:
    """Replay all of a fact's dimensions, and then the fact."""
    table, run = fact_table(warehouse, fact), Run()

    def prepare(target: Dimension | Fact) -> Table | DataFrame:
        if target is fact:
            return _get_pending_batches(
                warehouse, fact, table, get_history(fact.feed), run
            )
        return replay_dimension(warehouse, target, get_history(target.feed))

    batches, *_ = run_in_parallel(warehouse.spark, prepare, [fact, *fact.dimensions])
    load_fact(warehouse, fact, batches, run)
    return table


def replay_silver(warehouse: Warehouse, feed: Feed, history: DataFrame) -> Table:
    """Cleanse unprocessed rows from `history` and load them into the silver and quarantine tables."""
    table, run = silver_table(warehouse, feed), Run()
    load_silver(
        warehouse,
        feed,
        _register_pending_rows(
            warehouse, f"silver_{feed.name}", table, history, run
        ).filter("is_pending"),
        run,
    )
    return table


def load_gold_incremental(
    warehouse: Warehouse, source_dfs: Mapping[Feed, DataFrame], position_date: date
) -> Run:
    """Load new source rows into the dimensions and trade fact, and add to the snapshot for `position_date`.

    Positions are priced from the latest price batch, which silver retains between runs. Previously processed
    rows are skipped, so the call is idempotent. Returns the snapshot's run.

    A load scans its input several times, so incremental inputs are materialised once. The initial load
    receives full histories, where only the latest price batch is worth materialising.
    """
    is_initial_load = not fact_table(warehouse, FACT_TRADE).commits()

    def get_source_df(feed: Feed) -> DataFrame:
        return source_dfs[feed] if is_initial_load else materialise(source_dfs[feed])

    replay_with_dimensions(warehouse, FACT_TRADE, get_source_df)
    source_prices = get_source_df(PRICES)
    loaded_dates = map(
        date.fromisoformat,
        silver_table(warehouse, PRICES).summary().get("load_dates", ()),
    )
    latest_load_date = max(
        [source_prices.agg(F.max("load_date")).first()[0] or date.min, *loaded_dates]
    )
    latest_batch = source_prices.filter(
        col("load_date") == latest_load_date.isoformat()
    )
    prices = replay_silver(
        warehouse,
        PRICES,
        materialise(latest_batch) if is_initial_load else latest_batch,
    )
    run = Run()
    load_positions(
        warehouse,
        prices.read().withColumn("position_date", lit(position_date)),
        [position_date],
        run,
    )
    return run


def compute_replay_outcomes(dimension: Dimension, history: DataFrame) -> DataFrame:
    """Return each valid row's merge outcome for a replay into an empty dimension, without writing."""
    empty_df = create_empty_dataframe(history.sparkSession, dimension.columns)
    return compute_merge_outcomes(
        dimension, empty_df, get_valid_batches(history, dimension)
    )


def compute_replay_versions(dimension: Dimension, history: DataFrame) -> DataFrame:
    """Return the versions a replay would create, without assigning surrogate keys or writing."""
    return (
        compute_replay_outcomes(dimension, history)
        .filter(col("outcome") == OPENED)
        .select(*dimension.columns)
    )


def flag_replay_inserts(
    fact: Fact, history: DataFrame, with_rejected: bool = False
) -> DataFrame:
    """Return each load date's valid rows, flagging those a replay would insert as `is_new`, without writing.

    `with_rejected` also includes rejected rows, so a single cleansing pass gives the outcome of every row.
    """
    batches = (
        cleanse_daily(history, fact, by_id=True)
        if with_rejected
        else get_valid_batches(history, fact)
    )
    empty_df = create_empty_dataframe(history.sparkSession, fact.columns)
    eligible = is_valid() if with_rejected else None
    return mark_new(
        empty_df,
        batches.withColumns(fill_defaults(fact.defaults)),
        fact.feed.key,
        among=eligible,
    )


def _get_pending_batches(
    warehouse: Warehouse,
    target: Dimension | Fact,
    table: Table,
    history: DataFrame,
    run: Run,
) -> DataFrame:
    """Return the valid rows to merge. Load dates with new rows are cleansed in full, as in an initial load.

    Processed rows from the last loaded date are included again, because a new row may have eliminated the
    duplicate that outranked them. This is safe for rows with a non-null ID to match on.
    """
    registered_df = _register_pending_rows(warehouse, target.name, table, history, run)
    if not table.commits():
        return get_valid_batches(_repartition_by_id(registered_df, target.feed), target)
    can_reprocess = isnotnull(target.feed.key) & (
        col("load_date") >= _get_load_watermark(table)
    )
    return materialise(
        get_valid_batches(registered_df, target).filter(
            col("is_pending") | can_reprocess
        )
    )


def _repartition_by_id(history: DataFrame, feed: Feed) -> DataFrame:
    """Repartition by ID so daily cleansing and the cross-day merge share a shuffle, if both key on ID alone.

    To limit skew, hot keys (including null) are detected by sampling and first deduplicated to the latest row
    per day, matching the cleansing logic. Only then is the history scanned twice. Missing a hot key affects
    performance, not correctness.
    """
    if CLEANSERS[feed].same_record:
        return history
    counts = (
        history.select(feed.key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(feed.key)
        .count()
    )
    hot_keys = (
        counts.filter(col("count") >= _HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return history.repartition(feed.key)
    is_hot_key = isnull(feed.key) | col(feed.key).isin(
        [key for key, _ in hot_keys if key is not None]
    )
    deduped_hot_df = dedup_latest(
        history.filter(is_hot_key), [feed.key, *DAILY_BATCH_KEY]
    )
    return history.filter(~is_hot_key).unionByName(deduped_hot_df).repartition(feed.key)


def _get_load_watermark(table: Table) -> Column:
    return lit(table.summary().get("loaded_through", date.min.isoformat())).cast("date")


def _register_pending_rows(
    warehouse: Warehouse, name: str, table: Table, history: DataFrame, run: Run
) -> DataFrame:
    """Record unprocessed rows in the ledger and return all rows for their load dates, with an `is_pending` flag.

    Ledger entries take effect only once their run commits to `table`, so a failed load loses no rows.
    """
    ledger = warehouse.table(
        f"control.taken.{name}", _LEDGER_COLUMNS, cluster_by="load_date"
    )
    df = history.withColumns(
        {"word": shiftright("file_row_number", 6), "is_pending": lit(True)}
    )
    mask = expr("shiftleft(1L, int(file_row_number & 63))")
    committed_run_ids = {commit.run_id for commit in table.commits()}
    if committed_run_ids:
        failed_run_ids = [
            commit.run_id
            for commit in ledger.commits()
            if commit.run_id not in committed_run_ids
        ]
        source_dates = history.agg(collect_set("load_date")).first()[0]
        entries = ledger.read().filter(
            col("load_date").isin(source_dates) & ~col("run_id").isin(failed_run_ids)
        )
        # Let the optimiser eliminate the join when the ledger has no entries for these dates.
        if entries.isEmpty():
            entries = entries.limit(0)
        processed_bitmaps = entries.groupBy(*_LEDGER_KEY).agg(
            bit_or("bits").alias("bits")
        )
        df = df.join(processed_bitmaps, _LEDGER_KEY, "left").withColumn(
            "is_pending", ~col("bits").bitwiseAND(mask).eqNullSafe(mask)
        )

    new_entries = (
        df.filter("is_pending")
        .groupBy(*_LEDGER_KEY)
        .agg(*alias_columns(bits=bit_or(mask), run_id=lit(run.id)))
    )
    pending_dates = ledger.append(
        new_entries, run.id, load_dates=collect_set("load_date")
    )["load_dates"]
    ledger.compact()
    if committed_run_ids:
        df = df.filter(
            col("load_date").isin(list(map(date.fromisoformat, pending_dates)))
        )
    return df.select(*history.columns, "is_pending")
