"""Helpers for applying Python functions to a column in size-limited Arrow slices."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.session import ship_package

SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and reduce the Arrow batch size, unless it is already configured.

    Several copies of each batch are held off-heap, which is expensive at Spark's default size of 64 MB.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def iter_slices[T: (pa.Array, pa.RecordBatch)](
    values: T, max_bytes: int = SLICE_BYTES
) -> Iterator[T]:
    """Yield consecutive slices of at most `max_bytes`. A single value over the limit gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from iter_slices(values[: len(values) // 2], max_bytes)
        yield from iter_slices(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def map_slices(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to `column` one slice at a time, so its memory usage is independent of the batch size."""
    configure_workers(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    # Mark the UDF as nondeterministic so the optimiser does not inline it into a later filter and run it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))
