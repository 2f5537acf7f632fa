"""Detect record boundaries in CSV files of any size in parallel, using the ``csv_text`` grammar.

Files are read as lines, so Spark can split them freely. Whether a line starts inside quotes depends
on all preceding lines, but its state transition does not: it keeps, flips or sets the quote state.
Transitions compose, so each input split is divided into *chunks* with a bounded number of lines.
Each chunk is evaluated from both possible start states at once and reduced to a single transition.
A prefix scan over those transitions, one row per chunk, then resolves each chunk's actual state.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.columns import named
from shelfcast.functions.csv_text import (
    count_line_feeds,
    ends_in_quotes,
    has_cr_line_endings,
    strip_trailing_cr,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.numbering import ROW_ID, with_row_ids
from shelfcast.schemas import SOURCE_FILE
from shelfcast.sources.scratch import materialize

SPLIT = [SOURCE_FILE, "_split_start"]
"""Columns that identify a row's source file and input split."""

POSITION = [*SPLIT, ROW_ID]
"""Sort key for file order. Within a split, records have consecutive row ids."""

LINE_END = "_line_end"
"""Column holding the separator that a line was split on."""

MAX_RECORD_LINES = 1_000_000
"""Maximum lines per record. A longer record is rejected as having an unclosed quote."""

# A row's transition: its ending quote state when it starts outside and inside quotes, respectively.
_STEP = ("_opens", "_stays")
# A row's starting quote state and running record count, for each start state of its window.
_STATES = ("_if_outside", "_if_inside")
_COUNTS = ("_begun_if_outside", "_begun_if_inside")
# Up to this limit, Spark applies the per-file top-N filter before the shuffle.
_FIRST_PIECES = 1000
# Each chunk is sorted in a single task and has at most 2**_STRETCH_BITS lines.
_STRETCH_BITS = 16
_STRETCH = [*SPLIT, "_stretch"]


def add_position_columns(text_df: DataFrame) -> DataFrame:
    """Add the ``POSITION`` columns to the lines of a text source."""
    metadata_columns = [
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
    ]
    return with_row_ids(text_df.withColumns(dict(zip(SPLIT, metadata_columns))))


def _find_cr_delimited_files(read_text: Callable[[str | None], DataFrame]) -> list[str]:
    """Return the paths of CR-delimited files.

    Splitting on the wrong line ending would load a whole file as one row. Files are split on commas
    instead and classified by the first tokens that contain a quote or line ending. Collecting the
    paths is safe because the driver already holds the full file listing.
    """
    tokens = add_position_columns(read_text(",")).where(F.col(SPLIT[1]) == 0)
    relevant_tokens = tokens.where(F.col("value").rlike('["\r\n]'))
    row_number = F.row_number().over(Window.partitionBy(SOURCE_FILE).orderBy(ROW_ID))
    first_tokens = relevant_tokens.withColumn("_line", row_number).where(
        F.col("_line") <= _FIRST_PIECES
    )
    samples = first_tokens.groupBy(SOURCE_FILE).agg(
        _concat_lines(F.lit(",")).alias("start")
    )
    return [
        path
        for (path,) in samples.where(has_cr_line_endings(F.col("start")))
        .select(SOURCE_FILE)
        .collect()
    ]


def read_lines(
    read_text: Callable[[str | None], DataFrame], old_end: str | None = "\r"
) -> DataFrame:
    """Read lines using each file's own line ending, adding ``POSITION`` and ``LINE_END``.

    Args:
        read_text: Reads the files as a text source with the given line separator.
        old_end: Line separator for CR-delimited files. None splits on any line ending and
            records it as LF.
    """

    def add_line_metadata(text_df: DataFrame, line_end: str) -> DataFrame:
        return add_position_columns(text_df).withColumn(LINE_END, F.lit(line_end))

    if not (cr_files := _find_cr_delimited_files(read_text)):
        return add_line_metadata(read_text("\n"), "\n")
    # Spark pushes this filter down to the file listing, so only one scan opens each file.
    is_cr_file = F.col("_metadata.file_path").isin(cr_files)
    cr_lines = add_line_metadata(read_text(old_end).where(is_cr_file), old_end or "\n")
    return add_line_metadata(read_text("\n").where(~is_cr_file), "\n").union(cr_lines)


def _is_non_empty_line() -> Column:
    return ~F.col("value").isin("", "\r")


def try_parse_single_line_records(lines: DataFrame) -> tuple[str, DataFrame] | None:
    """Return the header and data records without a shuffle if every record is a single line.

    One pass verifies that no line has an unclosed quote, and that every file starts with the same
    header line and does not repeat it. Otherwise return None; see ``add_line_numbers``.
    """
    records = lines.where(_is_non_empty_line()).withColumn(
        "value", strip_trailing_cr(F.col("value"))
    )
    # A CR-delimited file reads as a single line, which must not be collected to the driver.
    header = F.when(~has_cr_line_endings(F.col("value")), F.col("value")).alias("value")
    header_row = records.where(F.col(SPLIT[1]) == 0).select(header).first()
    if header_row is None or header_row["value"] is None:
        return None
    is_header = F.col("value") == header_row["value"]
    split_stats = records.groupBy(*SPLIT).agg(
        F.min_by(is_header, ROW_ID).alias("is_headed"),
        F.count_if(is_header).alias("headers"),
        F.bool_or(ends_in_quotes(F.col("value"))).alias("is_open"),
    )
    is_eligible = (
        F.min_by("is_headed", SPLIT[1])
        & (F.sum("headers") == 1)
        & ~F.bool_or("is_open")
    )
    if (
        not split_stats.groupBy(SOURCE_FILE)
        .agg(is_eligible.alias("plain"))
        .where("NOT plain")
        .isEmpty()
    ):
        return None
    return header_row["value"], with_row_ids(records.where(~is_header))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``_STATES``: the last state set by a preceding row, toggled by each flip since then."""
    opens_quote, stays_quoted = map(F.col, _STEP)
    is_flipped = F.col("_is_flipped")
    last_set_state = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != is_flipped), True
    ).over(_preceding_rows_window(window))
    states = [
        F.coalesce(last_set_state, F.lit(start_state)) != is_flipped
        for start_state in (False, True)
    ]
    flip_count = F.count_if(opens_quote & ~stays_quoted).over(
        _preceding_rows_window(window)
    )
    return transitions.withColumn("_is_flipped", flip_count % 2 == 1).withColumns(
        dict(zip(_STATES, states))
    )


def _select_by_state(state: Column, columns: tuple[str, str]) -> Column:
    return F.when(state, F.col(columns[1])).otherwise(F.col(columns[0]))


def _compute_chunk_offsets(lines: DataFrame) -> DataFrame:
    """Return each chunk's starting quote state and its line and record offsets within the file."""
    end_states = [
        F.max_by(_select_by_state(F.col(state), _STEP), "_line") for state in _STATES
    ]
    chunks = lines.groupBy(*_STRETCH).agg(
        *[end_state.alias(name) for end_state, name in zip(end_states, _STEP)],
        *[F.max(name).alias(name) for name in (*_COUNTS, "_line")],
    )
    file_window = Window.partitionBy(SOURCE_FILE).orderBy(*_STRETCH[1:])
    is_inside = F.col(_STATES[0])

    def sum_preceding(count: Column) -> Column:
        return F.coalesce(
            F.sum(count).over(_preceding_rows_window(file_window)), F.lit(0)
        )

    return _add_quote_states(chunks, file_window).select(
        *_STRETCH,
        is_inside.alias("_is_inside"),
        sum_preceding(F.col("_line")).alias("_lines_before"),
        sum_preceding(_select_by_state(is_inside, _COUNTS)).alias("_records_before"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``_line`` (1-based line number per file) and ``_is_piece`` (part of a multiline record).

    The row id becomes the index of the record that the line starts, continues or follows, with 0
    for the header. The lines are shuffled once, by chunk, and materialized.
    """
    chunked_df = lines.withColumn(_STRETCH[-1], F.shiftright(ROW_ID, _STRETCH_BITS))
    chunk_window = Window.partitionBy(*_STRETCH).orderBy(ROW_ID)
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    transition = [
        ends_in_quotes(F.col("value"), start_state) for start_state in (False, True)
    ]
    record_counts = [
        F.count_if(_is_non_empty_line() & ~F.col(state)).over(running_window)
        for state in _STATES
    ]
    states_df = materialize(
        _add_quote_states(
            chunked_df.withColumns(dict(zip(_STEP, transition))), chunk_window
        )
        .withColumns(
            {
                **dict(zip(_COUNTS, record_counts)),
                "_line": F.count("*").over(running_window),
            }
        )
        .drop(ROW_ID, "_is_flipped")
    )
    is_inside = _select_by_state(F.col("_is_inside"), _STATES)
    return join_lookup(states_df, _compute_chunk_offsets(states_df), _STRETCH).select(
        *[named(name) for name in lines.columns if name != ROW_ID],
        (
            F.col("_records_before")
            + _select_by_state(F.col("_is_inside"), _COUNTS)
            - 1
        ).alias(ROW_ID),
        (F.col("_lines_before") + F.col("_line")).alias("_line"),
        (is_inside | F.col(_STEP[0])).alias("_is_piece"),
    )


def _concat_lines(separator: Column) -> Column:
    sorted_lines = F.sort_array(F.collect_list(F.struct("_line", "value")))
    return F.call_function("array_join", sorted_lines["value"], separator)


def find_unclosed_quote(numbered: DataFrame) -> tuple[str, int] | None:
    """Return the file and first line number of a record exceeding ``MAX_RECORD_LINES``, if any."""
    spans = numbered.where("_is_piece").groupBy(SOURCE_FILE, ROW_ID)
    spans = spans.agg(F.min("_line").alias("first"), F.count("*").alias("lines"))
    return (
        spans.where(F.col("lines") > MAX_RECORD_LINES)
        .select(SOURCE_FILE, "first")
        .first()
    )


def assemble_records(numbered: DataFrame) -> DataFrame:
    """Assemble ``add_line_numbers`` output into records, including headers.

    Only multiline records are shuffled.
    """
    single_line_df = numbered.where(~F.col("_is_piece") & _is_non_empty_line()).drop(
        "_line", "_is_piece"
    )
    group_keys = map(named, single_line_df.drop("value", SPLIT[1]).columns)
    by_record = numbered.where("_is_piece").groupBy(*group_keys)
    multiline_df = by_record.agg(
        _concat_lines(F.col(LINE_END)).alias("value"), F.min(SPLIT[1]).alias(SPLIT[1])
    )
    records = single_line_df.unionByName(multiline_df).drop(LINE_END)
    return records.withColumn("value", strip_trailing_cr(F.col("value")))


def split_into_file_parts(numbered: DataFrame, records: int) -> DataFrame:
    """Split files at record boundaries into parts whose CSV ``content`` includes the file's header.

    ``records_before`` and ``lines_before`` are offsets that convert a part's record and line
    numbers to those of the original file.
    """
    text = F.concat(_concat_lines(F.lit("\n")), F.lit("\n"))
    headers = (
        numbered.where(F.col(ROW_ID) <= 0)
        .groupBy(SOURCE_FILE)
        .agg(text.alias("header"))
    )
    part_index = F.call_function("div", F.col(ROW_ID), F.lit(records)).alias("part")
    parts = numbered.groupBy(SOURCE_FILE, part_index).agg(
        text.alias("text"), F.min("_line").alias("at")
    )
    header = F.when(F.col("part") > 0, F.col("header")).otherwise("")
    return join_lookup(parts, headers, [SOURCE_FILE]).select(
        SOURCE_FILE,
        F.concat(F.lit("\ufeff"), header, "text").alias("content"),
        F.greatest(F.col("part") * records - 1, F.lit(0)).alias("records_before"),
        (F.col("at") - 1 - count_line_feeds(header)).alias("lines_before"),
    )
