"""Distributed record parsing for CSV files of any size whose quoted cells may contain line breaks.

Spark's multiline mode reads each file in a single task, and an unclosed quote consumes the rest of the
file. This module instead reads files as lines, one block (input split) at a time. A task cannot know whether
its block starts inside a quoted cell, so it computes the quote state of its lines for both cases. The end
states of the blocks, one row each, are then chained in file order to resolve each block's actual start state.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from cohort_release.functions.csv_text import has_unclosed_quote
from cohort_release.operators.joins import join_lookup
from cohort_release.session import checkpoint, stored

_BLOCK_KEYS = ("file", "block")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-delimited ``line`` with its ``file``, ``block`` and ``place`` (the sort key within the block).

    Block boundaries depend on the number of executors, so the result is materialized to keep them stable.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
        has_unclosed_quote(col("value")).alias("opens_quote"),
    )
    return stored(lines, "csv-lines")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return each non-empty ``record`` with the ``file``, ``block`` and ``place`` of its first line.

    A record with an unclosed quote is truncated to its first line, which also has an unclosed quote. If no line
    leaves a quote open, each line is a record and no shuffle is needed.
    """
    records = (
        lines
        if lines.filter("opens_quote").isEmpty()
        else _assemble_multiline_records(lines)
    )
    line = col("line")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return records.select(
        *_BLOCK_KEYS, "place", line_without_cr.alias("record")
    ).filter(col("record") != "")


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    lines = checkpoint(_trace_quote_states(lines))
    block_states = checkpoint(_resolve_block_states(lines.filter("ends_block")))
    quote_state = when(col("starts_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    lines = join_lookup(lines, block_states, _BLOCK_KEYS).select(
        *_BLOCK_KEYS, "place", "line", quote_state.alias("state")
    )
    is_multiline = col("state.starts_inside") | col("state.ends_inside")
    return (
        lines.filter(~is_multiline)
        .drop("state")
        .unionByName(_merge_record_parts(lines.filter(is_multiline)))
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEYS).orderBy("place")


def _file_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("block")


def _ends_inside_quotes(
    from_outside: Column, from_inside: Column, window: WindowSpec, starts_inside: bool
) -> Column:
    """Return whether the parser is inside a quoted cell after the current row (a line or a block).

    ``from_outside`` and ``from_inside`` give the row's end state when it starts outside or inside a quoted cell.
    Each row therefore preserves the state, toggles it, or resets it to a fixed value. The current state is the
    value of the last reset, with all later toggles applied.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_toggled = (
        F.sum((from_outside & ~from_inside).cast("int")).over(running_window) % 2 == 1
    )
    reset_state = when(from_outside == from_inside, from_outside != is_toggled)
    return (
        coalesce(
            last(reset_state, ignorenulls=True).over(running_window), lit(starts_inside)
        )
        != is_toggled
    )


def _trace_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's quote state (``starts_inside``, ``ends_inside``) for both possible block start states."""
    line = col("line")
    start_states = {"if_outside": False, "if_inside": True}
    transitions = {
        "from_outside": col("opens_quote"),
        "from_inside": ~line.contains('"') | has_unclosed_quote(concat(lit('"'), line)),
    }
    end_states = {
        case: _ends_inside_quotes(*map(col, transitions), _block_window(), start)
        for case, start in start_states.items()
    }

    def build_state(case: str) -> Column:
        previous_state = lag(case, default=start_states[case]).over(_block_window())
        return struct(
            previous_state.alias("starts_inside"), col(case).alias("ends_inside")
        ).alias(case)

    ends_block = lead("place").over(_block_window()).isNull().alias("ends_block")
    return (
        lines.withColumns(transitions)
        .withColumns(end_states)
        .select(*lines.columns, *map(build_state, start_states), ends_block)
    )


def _resolve_block_states(last_lines: DataFrame) -> DataFrame:
    """Resolve whether each block actually starts inside a quoted cell (``starts_inside``)."""
    ends_inside = _ends_inside_quotes(
        col("if_outside.ends_inside"),
        col("if_inside.ends_inside"),
        _file_window(),
        False,
    )
    end_states = last_lines.select(*_BLOCK_KEYS, ends_inside.alias("ends_inside"))
    return end_states.select(
        *_BLOCK_KEYS,
        lag("ends_inside", default=False).over(_file_window()).alias("starts_inside"),
    )


def _merge_record_parts(parts: DataFrame) -> DataFrame:
    """Merge each multiline record into one row. A block's leading lines may continue a record from an earlier block.

    A record that starts after the last record end in its file is unterminated. Its continuation lines, which may
    be most of the file, are not collected.
    """
    position = struct("block", "place")
    record_start, record_end = (
        when(~col(f"state.{boundary}_inside"), position)
        for boundary in ("starts", "ends")
    )
    parts = checkpoint(
        parts.withColumn(
            "start", last(record_start, ignorenulls=True).over(_block_window())
        )
    )
    last_positions = parts.groupBy(*_BLOCK_KEYS).agg(
        F.max("start").alias("start"), F.max(record_end).alias("end")
    )
    carryover_df = last_positions.select(
        *_BLOCK_KEYS,
        F.max("start")
        .over(_file_window().rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"),
        F.max("end").over(Window.partitionBy("file")).alias("last_end"),
    )
    return checkpoint(
        join_lookup(parts, checkpoint(carryover_df), _BLOCK_KEYS)
        .filter((position <= col("last_end")) | ~col("state.starts_inside"))
        .groupBy("file", coalesce("start", "carried").alias("start"))
        .agg(sort_array(collect_list(struct("block", "place", "line"))).alias("parts"))
        .select("file", "start.*", array_join("parts.line", "\n").alias("line"))
    )
