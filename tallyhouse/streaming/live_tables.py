"""Live tables maintained from streams of raw feed rows or job events, which may arrive out of order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.feeds import LINEAGE_COLUMNS, PRICES, TIMESTAMP, TOTAL, TRADES
from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import truncate_to_hour
from tallyhouse.operators.quality import is_valid
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.batches import for_each_run
from tallyhouse.streaming.revisable import RetractableAggregate
from tallyhouse.warehouse.audit import is_end_event
from tallyhouse.warehouse.cleansing import standardise_and_validate
from tallyhouse.warehouse.core import Run, Warehouse
from tallyhouse.warehouse.valuation import QUOTE_COLUMNS, holding_terms

POSITIONS = RetractableAggregate(
    name="positions",
    identity={"trade_key": "string"},
    group={"account_id": "string", "security_id": "string"},
    measures={
        "trades": "bigint",
        "total_buy_quantity": TOTAL,
        "total_sell_quantity": TOTAL,
    },
)

HOURLY_VOLUME = RetractableAggregate(
    name="hourly_volume",
    identity={"window_start": TIMESTAMP, "trade_id": "string", "security_id": "string"},
    group={"security_id": "string", "window_start": TIMESTAMP},
    measures={"trades": "bigint", "bought_quantity": TOTAL, "sold_quantity": TOTAL},
)


def _upsert_aggregate_stream(
    aggregate_df: DataFrame, warehouse: Warehouse, name: str, table: Table
) -> DataStreamWriter:
    """Upsert the groups of a streaming aggregate that each micro-batch updates."""
    writer = for_each_run(
        aggregate_df,
        warehouse,
        name,
        lambda batch_df, run: table.upsert(batch_df, run.id),
        [table],
    )
    return writer.outputMode("update")


def latest_price_table(warehouse: Warehouse) -> Table:
    columns = ("security_id", "price_id", "price_date", *QUOTE_COLUMNS, "updated_at")
    return warehouse.table(
        "live.latest_prices",
        {name: PRICES.fields[name] for name in columns},
        key=["security_id"],
    )


def track_latest_prices(warehouse: Warehouse, prices: DataFrame) -> DataStreamWriter:
    """Maintain the latest valid quote for each security.

    Rows are validated independently, so an invalid correction does not supersede a valid quote.
    """
    quote = struct(
        "price_date", "updated_at", *LINEAGE_COLUMNS, "price_id", *QUOTE_COLUMNS
    )
    latest_df = (
        standardise_and_validate(prices, PRICES)
        .filter(is_valid())
        .groupBy("security_id")
        .agg(F.max(quote).alias("quote"))
    )
    return _upsert_aggregate_stream(
        latest_df.select("security_id", "quote.*"),
        warehouse,
        "latest_prices",
        latest_price_table(warehouse),
    )


def track_positions(warehouse: Warehouse, trades: DataFrame) -> DataStreamWriter:
    """Maintain quantities per account and security, counting each trade's latest version only if it is valid."""
    terms = holding_terms()
    measures = {
        "trades": lit(1),
        "total_buy_quantity": terms["bought"],
        "total_sell_quantity": terms["sold"],
    }
    # Trades with a null id are treated as one trade, under a key that cannot collide with a real id.
    trade_key = concat_ws("=", lit("id"), "trade_id")
    records = standardise_and_validate(trades, TRADES).withColumns(
        {"trade_key": trade_key}
        | {name: when(is_valid(), value) for name, value in measures.items()}
    )
    return for_each_run(
        POSITIONS.narrow(records),
        warehouse,
        POSITIONS.name,
        partial(POSITIONS.apply, warehouse),
        POSITIONS.tables(warehouse),
    )


def read_running_positions(warehouse: Warehouse) -> DataFrame:
    """Return the current positions maintained by `track_positions`."""
    positions_df = POSITIONS.totals_table(warehouse).read().filter(col("trades") > 0)
    return positions_df.withColumn(
        "net_quantity", col("total_buy_quantity") - col("total_sell_quantity")
    )


def late_trade_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "live.late_trades",
        {**TRADES.fields, **LINEAGE_COLUMNS, "load_timestamp": TIMESTAMP},
    )


def track_hourly_volume(
    warehouse: Warehouse, trades: DataFrame, lateness: timedelta = timedelta(weeks=1)
) -> DataStreamWriter:
    """Maintain trade counts and quantities per security and clock hour, deduplicating trades within each window.

    Rows loaded more than `lateness` after the trade go to the late trade table. Lateness is based on each
    row's load timestamp rather than a watermark, so the result does not depend on micro-batch boundaries.
    """
    terms = holding_terms()
    is_on_time = col("load_timestamp") - col("trade_date") <= lit(lateness)

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        late_trade_table(warehouse).append(batch_df.filter(~is_on_time), run.id)
        HOURLY_VOLUME.apply(warehouse, batch_df.filter(is_on_time), run)

    records = (
        standardise_and_validate(trades, TRADES)
        .filter(is_valid() & isnotnull("trade_id"))
        .withColumns(
            {
                "window_start": truncate_to_hour("trade_date"),
                "trades": lit(1),
                "bought_quantity": terms["bought"],
                "sold_quantity": terms["sold"],
            }
        )
    )
    return for_each_run(
        records,
        warehouse,
        HOURLY_VOLUME.name,
        process_batch,
        [late_trade_table(warehouse), *HOURLY_VOLUME.tables(warehouse)],
    )


def job_timing_table(warehouse: Warehouse) -> Table:
    time_columns = dict.fromkeys(
        ("start_time", "first_end_time", "last_event_time"), TIMESTAMP
    )
    return warehouse.table(
        "live.job_timings",
        {"job_id": "string", "job_name": "string", **time_columns},
        key=["job_id"],
    )


def track_job_timings(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Maintain the earliest start time and earliest end time for each job."""
    is_end = is_end_event()
    event_time = col("event_time")
    timings_df = events.groupBy("job_id").agg(
        *alias_columns(
            job_name=F.min(when(~is_end, col("job_name"))),
            start_time=F.min(when(~is_end, event_time)),
            first_end_time=F.min(when(is_end, event_time)),
            last_event_time=F.max(event_time),
        )
    )
    return _upsert_aggregate_stream(
        timings_df, warehouse, "job_timings", job_timing_table(warehouse)
    )


def find_overdue_jobs(
    warehouse: Warehouse, max_duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return jobs exceeding `max_duration`: SLOW if ended, STUCK if still running as of the latest event."""
    timings_df = job_timing_table(warehouse).read()
    effective_end_time = coalesce(
        "first_end_time", timings_df.select(F.max("last_event_time")).scalar()
    )
    overdue_status = when(isnull("first_end_time"), "STUCK").otherwise("SLOW")
    return (
        timings_df.filter(effective_end_time - col("start_time") > lit(max_duration))
        .withColumn("verdict", overdue_status)
        .drop("last_event_time")
    )
