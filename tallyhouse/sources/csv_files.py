"""Read a feed's CSV files as numbered records, using the same parsing rules for any file size.

A record is one line, unless it leaves a quoted field open and the following lines close that field properly
within `MAX_RECORD_LINES`. An unclosed quote therefore fails only its own line, and later records still load.
Lines containing only spaces are ignored, the first record is the header, and the rest are numbered from 1.

Spark's CSV reader processes a file with multiline fields in a single task. This module reads every file in
blocks of lines and combines them using one metadata row per block.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.feeds import Feed
from tallyhouse.functions import alias_columns
from tallyhouse.operators.merge import next_non_null
from tallyhouse.session import materialise
from tallyhouse.sources.csv_records import closes_quote, leaves_quote_open, split_fields
from tallyhouse.sources.files import escape_glob
from tallyhouse.sources.tables import materialise_with_metrics

MAX_RECORD_LINES = 100_000

# Only spaces, optionally followed by the CR of a CRLF line ending.
BLANK_LINE_PATTERN = r"\A *\r?\z"

_BLOCK_KEY = ["uri", "file_block_start"]
_BLANK_LINE_THRESHOLD = 16
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def read_landing_csv(
    files: DataFrame, feed: Feed, max_record_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Read `files` into records with the file-level columns, `file_row_number`, `record_text` and untyped fields.

    `files` has one row per file, with its `pieces` and the columns that uniquely identify it. For files with no
    multiline records and few blank lines, row numbers are derived from line positions without shuffling records.
    """
    file_columns = [name for name in files.columns if name != "pieces"]
    part_files = files.select(*file_columns, inline("pieces"))
    lines = _read_lines(part_files)
    blocks, metrics = materialise_with_metrics(
        _build_block_metadata(lines, part_files, file_columns),
        tangled=count_if(~col("_is_plain")),
    )

    record_columns = [*file_columns, "file_row_number", "record_text"]
    records = _build_single_line_records(lines, blocks.filter("_is_plain")).select(
        record_columns
    )
    if metrics["tangled"]:
        multiline_records = _build_multiline_records(
            lines, blocks.filter(~col("_is_plain")), file_columns, max_record_lines
        )
        records = records.union(multiline_records.select(record_columns))
    return split_fields(records, feed)


def _read_lines(part_files: DataFrame) -> DataFrame:
    """Read each line with its block key, a `_position` that increases within the block, and quote state flags.

    The result is materialised because a second scan might produce different block boundaries.
    """
    paths = [escape_glob(path) for (path,) in part_files.select("path").collect()]
    line = col("value")
    line_metadata = alias_columns(
        uri=col("_metadata.file_path"),
        _position=monotonically_increasing_id(),
        _is_blank=line.rlike(BLANK_LINE_PATTERN),
        _opens=leaves_quote_open(line),
        _closes=closes_quote(line),
    )
    return materialise(
        part_files.sparkSession.read.text(paths, lineSep="\n").select(
            line, "_metadata.file_block_start", *line_metadata
        )
    )


def _build_block_metadata(
    lines: DataFrame, part_files: DataFrame, file_columns: list[str]
) -> DataFrame:
    """Return one row per block. A line's 0-based index in its file is `_position` plus the block's `_shift`."""
    position = col("_position")
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        *alias_columns(
            _first=F.min(position),
            _lines=count("*"),
            _blanks=collect_list(when(col("_is_blank"), position)),
            _any_opens=bool_or("_opens"),
            _first_end=F.min(when(isnotnull("_closes"), struct(position, "_closes"))),
        )
    )
    file_window = _file_block_window(file_columns)
    blank_count = size("_blanks")
    is_plain = ~col("_any_opens") & (blank_count <= _BLANK_LINE_THRESHOLD)
    with_offsets = blocks.join(
        part_files.select("uri", *file_columns), "uri"
    ).withColumns(
        {
            "_shift": F.sum("_lines").over(file_window) - col("_lines") - col("_first"),
            "_blanks_before": F.sum(blank_count).over(file_window) - blank_count,
            "_is_plain": bool_and(is_plain).over(Window.partitionBy(*file_columns)),
        }
    )
    return with_offsets.withColumn(
        "_end",
        _closing_quote_position(col("_first_end._position"), col("_first_end._closes")),
    ).select(
        *(*_BLOCK_KEY, *file_columns, "_shift", "_blanks_before", "_is_plain"),
        *alias_columns(
            _blanks=when(col("_is_plain"), col("_blanks")),
            _end_after_block=next_non_null("_end", file_window),
        ),
    )


def _build_single_line_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    blanks_before = col("_blanks_before") + size(
        F.filter("_blanks", lambda position: position < col("_position"))
    )
    row_number = col("_position") + col("_shift") - blanks_before
    with_offsets = lines.filter(~col("_is_blank")).join(blocks, _BLOCK_KEY)
    return with_offsets.withColumns(
        {"file_row_number": row_number, "record_text": col("value")}
    ).filter("file_row_number > 0")


def _build_multiline_records(
    lines: DataFrame, blocks: DataFrame, file_columns: list[str], max_record_lines: int
) -> DataFrame:
    """Assemble lines into numbered records, with no task processing more than one block of a file.

    A block may start inside or outside a quoted field, so its records are counted for both states.
    One summary row per block then resolves the actual starting state and the number of preceding records.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("_position")
    file_window = _file_block_window(file_columns)

    def running_record_count(state_column: str, starts_open: bool) -> Column:
        starts_record = ~lag(state_column, default=starts_open).over(
            block_window
        ) & ~col("_is_blank")
        return count_if(starts_record).over(
            block_window.rowsBetween(*_CUMULATIVE_FRAME)
        )

    def resolve_by_start_state(prefix: str) -> Column:
        return when(col("_starts_open"), col(f"{prefix}_if_open")).otherwise(
            col(f"{prefix}_if_closed")
        )

    line_number = col("_position") + col("_shift")
    next_end = col("_next_end")
    starts_multiline = coalesce(
        col("_opens")
        & next_end["is_proper"]
        & (next_end["line"] - line_number < max_record_lines),
        lit(False),
    )
    line_states = (
        lines.join(blocks, _BLOCK_KEY)
        .withColumn("_end", _closing_quote_position(col("_position"), col("_closes")))
        .withColumn(
            "_next_end",
            coalesce(next_non_null("_end", block_window), "_end_after_block"),
        )
        .withColumns(
            {"_open_if_closed": starts_multiline, "_open_if_open": isnull("_closes")}
        )
    )
    record_counts = {
        "_count_if_closed": running_record_count("_open_if_closed", False),
        "_count_if_open": running_record_count("_open_if_open", True),
    }
    state_columns = ("_open_if_closed", "_open_if_open", *record_counts)
    propagated = _propagate_quote_states(line_states, block_window).withColumns(
        record_counts
    )
    counted_lines = materialise(
        propagated.select(
            *_BLOCK_KEY,
            *file_columns,
            "_position",
            "_shift",
            "_is_blank",
            "value",
            *state_columns,
        )
    )
    block_end_states = counted_lines.groupBy(*_BLOCK_KEY, *file_columns).agg(
        *(max_by(name, "_position").alias(name) for name in state_columns)
    )
    record_count = resolve_by_start_state("_count")
    block_start_states = (
        _propagate_quote_states(block_end_states, file_window)
        .withColumn(
            "_starts_open", lag("_open_if_closed", default=False).over(file_window)
        )
        .select(
            *_BLOCK_KEY,
            "_starts_open",
            (F.sum(record_count).over(file_window) - record_count).alias("_before"),
        )
    )
    ordered_lines = sort_array(collect_list(struct(line_number, "value")))
    return (
        counted_lines.join(block_start_states, _BLOCK_KEY)
        .withColumn("file_row_number", col("_before") + record_count - 1)
        .filter(
            (col("file_row_number") > 0)
            & (~col("_is_blank") | resolve_by_start_state("_open"))
        )
        .groupBy(*file_columns, "file_row_number")
        .agg(array_join(ordered_lines["value"], "\n").alias("record_text"))
    )


def _file_block_window(file_columns: list[str]) -> WindowSpec:
    """Return a window over a file's blocks in order. Shorter URIs sort first, so part 10 follows part 9."""
    return Window.partitionBy(*file_columns).orderBy(length("uri"), *_BLOCK_KEY)


def _closing_quote_position(position: Column, closes: Column) -> Column:
    return when(
        isnotnull(closes),
        struct(*alias_columns(line=position + col("_shift"), is_proper=closes)),
    )


def _propagate_quote_states(spans: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions from the start of the window through each span of text.

    `_open_if_closed` and `_open_if_open` indicate whether a quote is open after a span, given the prior state.
    Each span preserves the state, toggles it or resets it to a constant. The cumulative state is therefore
    the last reset value with all subsequent toggles applied.
    """
    cumulative_window = window.rowsBetween(*_CUMULATIVE_FRAME)
    if_closed = col("_open_if_closed")
    if_open = col("_open_if_open")
    flipped = col("_flipped")
    last_reset = last(
        when(if_closed == if_open, if_closed != flipped), ignorenulls=True
    ).over(cumulative_window)
    return spans.withColumn(
        "_flipped", count_if(if_closed & ~if_open).over(cumulative_window) % 2 == 1
    ).withColumns(
        {
            "_open_if_closed": coalesce(last_reset, lit(False)) != flipped,
            "_open_if_open": coalesce(last_reset, lit(True)) != flipped,
        }
    )
