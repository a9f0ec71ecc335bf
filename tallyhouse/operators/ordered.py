"""Running totals, ranks and exact percentiles over groups of any size.

A plain window sends a whole group to one task, which is a bottleneck for hot groups: those that sampling shows
to be larger than an average partition. Hot groups are range-partitioned into slices of roughly equal size.
Each slice is scanned independently, then corrected using the aggregates of the group's other slices. There are
no more hot groups than partitions, so there are at most twice as many slices as partitions regardless of data
volume. This bound makes the corrections safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName, all_of, alias_columns
from tallyhouse.operators.recurrence import compose_affine_steps
from tallyhouse.session import materialise
from tallyhouse.sources.tables import materialise_with_metrics

_SLICE_ID = "_slice"
_UNSLICED = -1
_SAMPLES_PER_PARTITION = 100

# Hash of the group keys, for cheap filtering and sorting (see `dedup.build_key_window`).
_GROUP_HASH = "_group_hash"


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_COMBINERS = {F.sum: _null_safe_add, F.min: least, F.max: greatest}


@dataclass(frozen=True)
class RunningAggregate:
    """An `F.sum`, `F.min` or `F.max` of a value, either cumulative through the current row or over the whole group."""

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    whole_group: bool = False

    def correction(self, slice_total: str, across_slices: WindowSpec) -> Column:
        """Aggregate the totals of the group's preceding slices, or of all its slices if `whole_group` is set."""
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(slice_total).over(
            across_slices.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def corrected(self, correction: str, within_slice: WindowSpec) -> Column:
        """Combine the slice-local aggregate with its correction, which is null if none is needed."""
        frame_end = Window.unboundedFollowing if self.whole_group else Window.currentRow
        local_total = self.aggregate(self.value).over(
            within_slice.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        combine = coalesce if self.whole_group else _COMBINERS[self.aggregate]
        return combine(col(correction), local_total)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with hot groups split into slices. `order` is an ascending sort key, unique within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_groups: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        hashed, metrics = materialise_with_metrics(
            df.withColumn(_GROUP_HASH, xxhash64(lit(0), *keys))
        )
        hot_hashes = _detect_hot_groups(hashed, metrics["row_count"])
        sliced = hashed.filter(~col(_GROUP_HASH).isin(hot_hashes)).withColumn(
            _SLICE_ID, lit(_UNSLICED)
        )
        if hot_hashes:
            # Range boundaries are sampled, so materialise the slices to keep them consistent across reads.
            repartitioned = hashed.filter(
                col(_GROUP_HASH).isin(hot_hashes)
            ).repartitionByRange(*keys, *order)
            sliced = sliced.union(
                materialise(repartitioned.withColumn(_SLICE_ID, spark_partition_id()))
            )
        return cls(sliced, keys, order, bool(hot_hashes))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_ID, _GROUP_HASH)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.withColumns(columns))

    def with_running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add a column for each running aggregate."""
        slice_totals = (
            self._hot(self.sliced)
            .groupBy(_GROUP_HASH, *self.keys, _SLICE_ID)
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in aggregates.items()
                )
            )
        )
        corrections = slice_totals.select(
            *self.keys,
            _SLICE_ID,
            *(
                spec.correction(name, self._across_slices()).alias(name)
                for name, spec in aggregates.items()
            ),
        )
        corrected = {
            name: spec.corrected(name, self._within_slice())
            for name, spec in aggregates.items()
        }
        return replace(
            self, sliced=self._attach(self.sliced, corrections).withColumns(corrected)
        )

    def with_recurrence(
        self, name: str, factor: Column, term: Column, keep: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add column `name` with the linear recurrence `x[i] = factor * x[i - 1] + term`, starting from 0.

        Steps are first composed within each slice. Composing a group's slices then gives each subsequent
        slice's initial value. Only the key, order and `keep` columns are retained from the input.
        """
        within_slice = self._within_slice()
        across_slices = self._across_slices()
        steps = self.sliced.select(
            *self.keys,
            *self.order,
            *keep,
            _SLICE_ID,
            _GROUP_HASH,
            *alias_columns(
                factor=factor.cast("double"),
                term=term.cast("double"),
                step_number=row_number().over(within_slice),
                is_last=lead(_SLICE_ID).over(within_slice).isNull(),
            ),
        )
        local_scan = materialise(compose_affine_steps(steps))
        slice_ends = self._hot(
            local_scan.filter("is_last").select(
                _GROUP_HASH, *self.keys, _SLICE_ID, "factor", "term"
            )
        )
        slice_steps = slice_ends.withColumns(
            {
                "step_number": row_number().over(across_slices),
                "next": lead(_SLICE_ID).over(across_slices),
            }
        )
        initial_values = compose_affine_steps(slice_steps).select(
            *self.keys, col("next").alias(_SLICE_ID), col("term").alias("_start")
        )
        value = col("term") + coalesce(col("factor") * col("_start"), lit(0.0))
        result = self._attach(local_scan, initial_values).select(
            *self.keys, *self.order, *keep, _SLICE_ID, _GROUP_HASH, value.alias(name)
        )
        return replace(self, sliced=result)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_GROUP_HASH, *self.keys, _SLICE_ID).orderBy(
            *self.order
        )

    def _across_slices(self) -> WindowSpec:
        """Return a window over each group's slices, for DataFrames with one row per group and slice."""
        return Window.partitionBy(_GROUP_HASH, *self.keys).orderBy(_SLICE_ID)

    def _hot(self, df: DataFrame) -> DataFrame:
        """Filter to rows in hot groups. If there are none, the optimiser prunes the corrections from the plan."""
        return df.filter(lit(self.has_hot_groups) & (col(_SLICE_ID) != _UNSLICED))

    def _attach(self, df: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Broadcast `per_slice`, which covers only hot groups, and left-join it on the group keys and slice id."""
        aliases = {name: f"_for_{name}" for name in (*self.keys, _SLICE_ID)}
        join_condition = all_of(
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        )
        return df.join(
            broadcast(per_slice.withColumnsRenamed(aliases)), join_condition, "left"
        ).drop(*aliases.values())


def _detect_hot_groups(df: DataFrame, row_count: int) -> list[int]:
    """Return the hashes of groups exceeding one partition's share of a sample. A miss only affects performance."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(row_count, _SAMPLES_PER_PARTITION * num_partitions)
    counts = (
        df.sample(sample_size / max(row_count, 1), seed=0).groupBy(_GROUP_HASH).count()
    )
    return [
        row[_GROUP_HASH]
        for row in counts.filter(col("count") * num_partitions > sample_size).collect()
    ]


def with_rank(
    df: DataFrame, name: str, value_column: str, id_columns: Sequence[str]
) -> DataFrame:
    """Add column `name` with the SQL `RANK` by `value_column` descending. `id_columns` uniquely identify a row."""
    ordered = OrderedGroups.of(
        df.withColumn("_descending", -col(value_column)),
        [],
        ["_descending", *id_columns],
    )
    # The running maximum of this struct gives the current value and its first position, so ties share a rank.
    rank_key = struct("_descending", (-col("_place")).alias("negated_place"))
    ranked = ordered.with_running(_place=RunningAggregate(F.sum, lit(1))).with_running(
        _first=RunningAggregate(F.max, rank_key)
    )
    return ranked.rows.withColumn(name, -col("_first.negated_place")).drop(
        "_descending", "_place", "_first"
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    **positions: Callable[[Column], Column],
) -> DataFrame:
    """Compute exact percentiles: each group's values at the given positions in ascending order, ignoring nulls.

    Each keyword argument names an output column and maps the group size to a 1-based position.
    """
    value_counts = (
        df.filter(isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(count("*").alias("_equal"))
    )
    cumulative_counts = OrderedGroups.of(
        value_counts, keys, [value_column]
    ).with_running(
        _last_place=RunningAggregate(F.sum, "_equal"),
        _size=RunningAggregate(F.sum, "_equal", whole_group=True),
    )
    return cumulative_counts.rows.groupBy(*keys).agg(
        *(
            F.min(
                when(col("_last_place") >= position(col("_size")), col(value_column))
            ).alias(name)
            for name, position in positions.items()
        )
    )


def percentile_position(numerator: int, denominator: int) -> Callable[[Column], Column]:
    """Return a nearest-rank position function for `order_statistics`: `ceil(size * numerator / denominator)`."""
    return lambda size: call_function(
        "div", size * numerator + (denominator - 1), lit(denominator)
    )
