"""Time series operators: validity intervals, as-of cumulative totals and trailing windows."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from tallyhouse.functions import ColumnOrName, alias_columns
from tallyhouse.functions.dates import (
    date_array,
    epoch_micros,
    first_on_or_after,
    to_micros,
    period_index,
)
from tallyhouse.operators.dedup import build_key_window
from tallyhouse.operators.versions import in_effect

_SPANS_PER_PERIOD = 4


def build_validity_intervals(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Convert one row per key and day into versions, each effective until the day before the key's next row."""
    next_day = lead(day).over(Window.partitionBy(*keys).orderBy(day))
    return df.withColumns(
        {"effective_start_date": col(day), "effective_end_date": date_sub(next_day, 1)}
    )


def explode_versions_by_day(
    versions: DataFrame, days: Sequence[date], name: str
) -> DataFrame:
    """Explode each version into one row per date in `days` on which it is effective, stored in column `name`."""
    return versions.withColumn(name, explode(F.filter(date_array(days), in_effect)))


def cumulative_totals_as_of(
    df: DataFrame,
    keys: Sequence[str],
    day: ColumnOrName,
    days: Sequence[date],
    name: str,
    **measures: Column
) -> DataFrame:
    """Compute cumulative sums per key as of each date in `days`, with the as-of date in column `name`.

    Rows are pre-aggregated per period. Each running total is then forward-filled only until the key's next change.
    """
    days = sorted(set(days))
    period_totals = (
        df.withColumn(name, first_on_or_after(day, days))
        .groupBy(*keys, name)
        .agg(*(F.sum(value).alias(measure) for measure, value in measures.items()))
        .filter(isnotnull(name))
    )
    if len(days) == 1:
        return period_totals
    window = Window.partitionBy(*keys).orderBy("_place")
    running_totals = {measure: F.sum(measure).over(window) for measure in measures}
    fill_length = lead("_place", default=len(days) + 1).over(window) - col("_place")
    return (
        period_totals.withColumn(
            "_place", array_position(date_array(days), col(name)).cast("int")
        )
        .withColumns(running_totals | {"_days": fill_length})
        .withColumn(
            name, explode(F.slice(date_array(days), col("_place"), col("_days")))
        )
        .drop("_place", "_days")
    )


def aggregate_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    span: timedelta,
    is_event: Column,
    amount_column: str,
) -> DataFrame:
    """For each key and timestamp, aggregate the `is_event` rows in the trailing `span` (both bounds inclusive).

    Returns the keys and timestamp with `events`, `event_total`, `first_event_time` and `last_event_time`,
    omitting windows with no events. Rows are pre-aggregated per timestamp, then bucketed into periods that each
    overlap the previous one by `span`. This avoids a self-join and spreads each key across tasks.
    """
    timestamp_totals = df.groupBy(*keys, time_column).agg(
        *alias_columns(
            _events=count_if(is_event), _total=F.sum(when(is_event, col(amount_column)))
        )
    )
    first_period, last_period = (
        period_index(ts, span * _SPANS_PER_PERIOD)
        for ts in (time_column, col(time_column) + lit(span))
    )
    bucketed = timestamp_totals.select(
        "*",
        posexplode(sequence(first_period, last_period)).alias("_borrowed", "_period"),
        *alias_columns(
            _micros=epoch_micros(time_column),
            _event_time=when(col("_events") > 0, col(time_column)),
        ),
    )
    # Unbounded-preceding frames take one pass, whereas Spark recomputes a sliding frame for every row.
    bucketed, period_window = build_key_window(bucketed, [*keys, "_period"])
    start = Window.unboundedPreceding
    span_micros = to_micros(span)
    cumulative_window = period_window.orderBy("_micros").rangeBetween(start, 0)
    expired_window = period_window.orderBy("_micros").rangeBetween(
        start, -span_micros - 1
    )
    unexpired_window = period_window.orderBy(desc("_micros")).rangeBetween(
        start, span_micros
    )

    def sum_over_span(name: str) -> Column:
        return F.sum(name).over(cumulative_window) - coalesce(
            F.sum(name).over(expired_window), lit(0)
        )

    aggregated = bucketed.select(
        *keys,
        time_column,
        "_borrowed",
        *alias_columns(
            events=sum_over_span("_events"),
            event_total=sum_over_span("_total"),
            first_event_time=F.min("_event_time").over(unexpired_window),
            last_event_time=F.max("_event_time").over(cumulative_window),
        ),
    )
    return aggregated.filter((col("_borrowed") == 0) & (col("events") > 0)).drop(
        "_borrowed"
    )
