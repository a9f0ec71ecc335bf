"""Pass-through alerts: detect withdrawals of nearly all of a large deposit within 24 hours."""

from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    col,
    collect_list,
    date_add,
    explode,
    expr,
    floor,
    log,
    sequence,
    shiftright,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.feeds import CASH, TIMESTAMP
from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import to_calendar_date, epoch_micros, to_micros
from tallyhouse.operators.groups import aggregate_for_skew_join
from tallyhouse.operators.quality import is_valid
from tallyhouse.session import materialise
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.batches import for_each_run
from tallyhouse.warehouse.cleansing import standardise_and_validate
from tallyhouse.warehouse.core import Run, Warehouse

LARGE_DEPOSIT_THRESHOLD = 5000
MIN_WITHDRAWAL_RATIO = Decimal("0.9")

_ACCOUNT_CURRENCY_KEY = ["account_id", "currency"]
_WITHDRAWAL_KEY = [
    "reference_number",
    *_ACCOUNT_CURRENCY_KEY,
    "transaction_date",
    "amount",
]

# The deposit amounts that a withdrawal can match span a ratio of 1 / 0.9. Each amount band is slightly
# narrower and the search range slightly wider, so floating-point error cannot affect the result.
_BAND_RATIO = 0.999 / float(MIN_WITHDRAWAL_RATIO)
_SEARCH_RATIO = 1.001 / float(MIN_WITHDRAWAL_RATIO)

# Hierarchical time buckets of 2^n microseconds: about 19 hours, 2 minutes, a quarter of a second,
# half a millisecond and one microsecond. Each parent bucket has 512 child buckets.
_TIME_BUCKET_BITS = (36, 27, 18, 9, 0)


def alert_table(warehouse: Warehouse) -> Table:
    columns = {name: CASH.fields[name] for name in _WITHDRAWAL_KEY} | {
        "deposit_time": TIMESTAMP
    }
    return warehouse.table("live.pass_through_alerts", columns, key=_WITHDRAWAL_KEY)


def watch_pass_through(warehouse: Warehouse, cash: DataFrame) -> DataStreamWriter:
    """Maintain the pass-through alert table from a stream of cash transactions.

    Deposits and withdrawals can arrive in any order and arbitrarily late, so both are stored as state.
    Each micro-batch recomputes matches only for stored transactions of the same accounts within a day of it.
    """
    columns = {
        name: CASH.fields[name] for name in (*_WITHDRAWAL_KEY, "transaction_type")
    } | {"day": "date"}
    state_table = warehouse.table("state.large_movements", columns, cluster_by="day")
    is_deposit, is_withdrawal = (
        col("transaction_type") == txn_type for txn_type in ("DEPOSIT", "WITHDRAWAL")
    )
    amount = col("amount")

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        state_table.append(batch_df, run.id)
        neighbouring_days = array(*(date_add("day", offset) for offset in (-1, 0, 1)))
        affected_keys_df = (
            state_table.changes(run.id)
            .select(*_ACCOUNT_CURRENCY_KEY, explode(neighbouring_days).alias("day"))
            .distinct()
        )
        candidates_df = materialise(state_table.read(matching=affected_keys_df))
        alert_table(warehouse).upsert(
            match_deposits(
                candidates_df.filter(is_withdrawal), candidates_df.filter(is_deposit)
            ),
            run.id,
        )

    large_transactions_df = (
        standardise_and_validate(cash, CASH)
        .filter(is_valid() & (col("transaction_status") == "SUCCESS"))
        .dropna(subset=["account_id", "transaction_date"])
        .filter(
            (is_deposit & (amount >= LARGE_DEPOSIT_THRESHOLD))
            | (
                is_withdrawal
                & (amount >= LARGE_DEPOSIT_THRESHOLD * MIN_WITHDRAWAL_RATIO)
            )
        )
        .withColumn("day", to_calendar_date("transaction_date"))
    )
    return for_each_run(
        large_transactions_df.select(*columns),
        warehouse,
        "pass_through",
        process_batch,
        [state_table, alert_table(warehouse)],
    )


def match_deposits(withdrawals: DataFrame, deposits: DataFrame) -> DataFrame:
    """Return distinct withdrawals matching a deposit in the preceding 24 hours, with the latest `deposit_time`.

    To avoid a many-to-many join, deposits are aggregated to their min and max amount per amount band and
    time bucket. A band is narrower than a withdrawal's matching range, so it contains a match if and only if
    its min or max matches. The search then drills down through successively finer buckets, each a single row
    listing its child buckets, so the output of every join is linear in the number of withdrawals.
    """
    amount, micros = col("amount"), col("micros")

    def get_lookback_bounds(bits: int) -> tuple[Column, Column]:
        """Return the first and last bucket of 2^bits microseconds in a withdrawal's lookback window."""
        return shiftright(micros - to_micros(timedelta(hours=24)), bits), shiftright(
            micros, bits
        )

    def to_amount_band(value: Column) -> Column:
        return floor(log(_BAND_RATIO, value))

    def contains_match(bucket: Column) -> Column:
        min_matches, max_matches = (
            amount.between(bucket[bound] * MIN_WITHDRAWAL_RATIO, bucket[bound])
            for bound in ("least", "greatest")
        )
        return min_matches | max_matches

    banded_deposits_df = deposits.withColumns(
        {"band": to_amount_band(amount), "micros": epoch_micros("transaction_date")}
    )
    candidates_df = (
        withdrawals.select(
            *_WITHDRAWAL_KEY, epoch_micros("transaction_date").alias("micros")
        )
        .withColumn(
            "band",
            explode(
                sequence(to_amount_band(amount), to_amount_band(amount * _SEARCH_RATIO))
            ),
        )
        .withColumn(
            "stretch", explode(sequence(*get_lookback_bounds(_TIME_BUCKET_BITS[0])))
        )
    )
    for parent_bits, child_bits in pairwise(_TIME_BUCKET_BITS):
        bucket_ids = alias_columns(
            stretch=shiftright(micros, parent_bits), part=shiftright(micros, child_bits)
        )
        child_buckets_df = banded_deposits_df.groupBy(
            *_ACCOUNT_CURRENCY_KEY, "band", *bucket_ids
        ).agg(*alias_columns(least=F.min(amount), greatest=F.max(amount)))
        child_bucket_list = collect_list(struct("part", "least", "greatest"))
        parent_buckets_df = aggregate_for_skew_join(
            child_buckets_df,
            [*_ACCOUNT_CURRENCY_KEY, "band", "stretch"],
            parts=child_bucket_list,
        )

        # Matches in the withdrawal's own bucket may all come after it, so also search the latest earlier matching bucket.
        first_bucket, withdrawal_bucket = get_lookback_bounds(child_bits)
        matching_buckets = F.filter(
            "parts",
            lambda bucket: bucket["part"].between(first_bucket, withdrawal_bucket)
            & contains_match(bucket),
        )["part"]
        next_buckets = array(
            array_max("matching"),
            array_max(array_remove("matching", withdrawal_bucket)),
        )
        candidates_df = (
            candidates_df.join(
                parent_buckets_df, [*_ACCOUNT_CURRENCY_KEY, "band", "stretch"]
            )
            .withColumn("matching", matching_buckets)
            .withColumn("stretch", explode(array_distinct(array_compact(next_buckets))))
            .drop("parts", "matching")
        )
    time_since_deposit = (micros - col("stretch")) * expr("interval 1 microsecond")
    return candidates_df.groupBy(*_WITHDRAWAL_KEY).agg(
        F.max(col("transaction_date") - time_since_deposit).alias("deposit_time")
    )
