"""Compound daily portfolio returns without materialising a row per portfolio and day.

Daily values exist only as arrays within a task. The arrays hold Python integers, so sums are exact regardless
of magnitude or order, and offsetting amounts net to 0.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.ratios import from_decimals
from tallyhouse.operators.groups import gather
from tallyhouse.session import ship_package

_HOLDING_PERIOD_COLUMNS = ("trades", "first", "held", "prices", "purchases", "sales")
_PORTFOLIOS_PER_BATCH = 1000


def compute_time_weighted_growth(
    spells: DataFrame, portfolio_keys: Sequence[str], days: int
) -> DataFrame:
    """Compute each portfolio's `trades`, `invested_days` and `log_growth` (sum of log(end / start) on those days).

    Each row of `spells` is a holding period: a quantity `held` from day `first` (1-based), with one integer in
    `prices` for each of the `days` it covers. Its `trades`, `purchases` and `sales` occur on its first day.
    Quantities and amounts must be non-null decimals of the same scale. Each task pre-aggregates its holding
    periods, so a hot portfolio is reduced to a few partial aggregates.
    """
    ship_package(spells.sparkSession)
    clustered = gather(
        spells.select(*portfolio_keys, *_HOLDING_PERIOD_COLUMNS), *portfolio_keys
    )
    partials = _reduce_consecutive_groups(
        clustered,
        len(portfolio_keys),
        partial(_sum_holding_periods, days),
        "trades bigint, sums binary",
    )
    sorted_partials = partials.repartition(*portfolio_keys).sortWithinPartitions(
        *portfolio_keys
    )
    return _reduce_consecutive_groups(
        sorted_partials,
        len(portfolio_keys),
        _compound_daily_returns,
        "trades bigint, invested_days int, log_growth double",
    )


def _sum_holding_periods(days: int, spells: Iterable[tuple]) -> tuple[int, bytes]:
    """Return the trade count and the pickled daily market values, purchases and sales. Day 0 is a zero baseline."""
    total_trades = 0
    daily_totals = np.zeros((3, days + 1), object)
    market_values, daily_purchases, daily_sales = daily_totals
    for trade_count, first_day, quantity, prices, purchases, sales in spells:
        total_trades += trade_count
        market_values[first_day : first_day + len(prices)] += (
            prices.astype(object) * quantity
        )
        daily_purchases[first_day] += purchases
        daily_sales[first_day] += sales
    return total_trades, pickle.dumps(daily_totals.tolist())


def _compound_daily_returns(parts: Iterable[tuple]) -> tuple[int, int, float | None]:
    total_trades, daily_totals = 0, 0
    for trade_count, pickled_totals in parts:
        total_trades = total_trades + trade_count
        daily_totals = daily_totals + np.array(pickle.loads(pickled_totals), object)
    market_values, daily_purchases, daily_sales = daily_totals
    start = (market_values[:-1] + daily_purchases[1:]).astype(float)
    end = (market_values[1:] + daily_sales[1:]).astype(float)
    is_invested = (start > 0) & (end > 0)
    log_returns = np.log(end[is_invested] / start[is_invested])
    return (
        total_trades,
        len(log_returns),
        log_returns.sum() if len(log_returns) else None,
    )


def _reduce_consecutive_groups(
    df: DataFrame, num_keys: int, reducer: Callable[[Iterable], tuple], result_ddl: str
) -> DataFrame:
    """Group consecutive rows by their first `num_keys` columns and reduce each group's other columns to one row."""
    schema = StructType(
        df.schema.fields[:num_keys] + StructType.fromDDL(result_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*map(_decode_arrow_column, batch.columns))
        )
        groups = groupby(records, lambda record: record[:num_keys])
        reduced = (
            key + reducer(record[num_keys:] for record in group)
            for key, group in groups
        )
        for chunk in batched(reduced, _PORTFOLIOS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(reduce_partition, schema)


def _decode_arrow_column(column: pa.Array) -> Sequence:
    """Convert an Arrow column to Python values, with decimals as unscaled integers and lists as NumPy arrays."""
    if pa.types.is_decimal(column.type):
        return from_decimals(column).numerator
    if pa.types.is_list(column.type):
        items = column.values.to_numpy()
        offsets = column.offsets.to_numpy().tolist()
        return [items[start:end] for start, end in zip(offsets, offsets[1:])]
    return column.to_numpy(zero_copy_only=False).tolist()
