"""Splittable CSV reader that supports multiline quoted fields.

A task that starts in the middle of a file cannot know whether it is inside quotes, so files are first read as plain
lines. The few lines that can start or end a multiline record are paired up per file, and only the lines in those
ranges are shuffled and reassembled. A quote inside an unquoted field is treated as a literal character.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.primitives.ordered import (
    with_row_number,
    with_bounded_window,
    with_running_max,
    with_running_sum,
)
from hazegrid.session import prepare

# No valid field has this many line breaks. A longer record is assumed to result from two stray quotes.
MAX_RECORD_LINES = 100_000

_OPEN_CELL = r'"(?:[^"]++|"")*+'
_CELL = rf'(?:{_OPEN_CELL}"|(?!")[^,\r\n]*+)'
_ENDS_INSIDE_QUOTES = rf"\A(?:{_CELL},)*+{_OPEN_CELL}\z"
_WHOLE_RECORD = rf"\A(?:{_CELL},)*+{_CELL}\r?\z"


class DamagedFileError(ValueError):
    """Raised when an input file cannot be read without data loss or corruption."""


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as (file_path, file_id, line_no, line), where ``line`` is a full record without its line ending.

    File IDs are 0-based in path order, and ``line_no`` is the 0-based line on which the record starts. Lines end
    with LF or CRLF. An unterminated quoted field, text after a closing quote, or a lone carriage return outside
    quotes raises a ``DamagedFileError`` that identifies the file and line.
    """
    lines_df = read_numbered_lines(spark, path)
    line = F.col("line")
    candidates_df = materialize(
        _classify_lines(
            lines_df.filter(line.contains('"') | line.contains("\r"))
        ).filter("closes OR NOT whole")
    )
    if not candidates_df.filter("NOT whole").isEmpty():
        multiline_index_df = prepare_lookup_table(
            _group_multiline_records(candidates_df.filter("opens OR closes"))
        )
        grouped_lines = lines_df.join(
            multiline_index_df, ["file_id", "line_no"]
        ).groupBy("file_path", "file_id", "first_line")
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
        reassembled_df = materialize(
            grouped_lines.agg(F.array_join(sorted_lines, "\n")).toDF(*lines_df.columns)
        )
        _raise_if_malformed(
            candidates_df.join(
                multiline_index_df, ["file_id", "line_no"], "anti"
            ).unionByName(_classify_lines(reassembled_df))
        )
        lines_df = (
            lines_df.join(multiline_index_df, ["file_id", "line_no"], "anti")
            .select(*lines_df.columns)
            .union(reassembled_df)
        )
    return lines_df.withColumn(
        "line", F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )


def are_well_formed(spark: SparkSession, path: str) -> bool:
    """Return whether small CSV files parse unambiguously: no malformed records and one line ending style per file."""
    record_pattern = f"(?:{_CELL},)*+{_CELL}"
    single_line_pattern = record_pattern.replace('[^"]', r'[^"\r\n]')
    file_pattern = rf"\A\ufeff?+{single_line_pattern}(?:(?:\n{record_pattern})*+|(?:\r\n{single_line_pattern})*+)\z"
    contents_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return (
        contents_df.select(F.count_if(~F.col("value").rlike(file_pattern))).first()[0]
        == 0
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_path, file_size) for the files under a path without opening them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select("_metadata.file_path", "_metadata.file_size")


def assign_file_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_path, file_id) for the files under a path, with 0-based IDs in path order."""
    return with_row_number(list_files(spark, path), ["file_path"]).selectExpr(
        "file_path", "position - 1 AS file_id"
    )


def read_numbered_lines(
    spark: SparkSession, path: str, glob_pattern: str = "*"
) -> DataFrame:
    """Read text files matching ``glob_pattern`` as (file_path, file_id, line_no, line). Only line counts are shuffled."""
    raw_df = prepare(spark).read.text(
        path, lineSep="\n", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    split_cols = ["file_path", "file_block_start"]
    row_id_sql = "monotonically_increasing_id() AS row"
    lines_df = materialize(
        raw_df.selectExpr("_metadata.*", "value").selectExpr(
            *split_cols, "value", row_id_sql
        )
    )
    split_sizes_df = materialize(
        lines_df.groupBy(*split_cols).agg(
            F.min("row").alias("first_row"), F.count("*").alias("lines")
        )
    )
    split_starts_df = with_running_sum(
        split_sizes_df, ["file_path"], ["file_block_start"], F.col("lines")
    )
    offsets_df = split_starts_df.selectExpr(
        *split_cols, "sum_before - first_row AS shift"
    ).join(assign_file_ids(spark, path), "file_path")
    joined_df = lines_df.join(prepare_lookup_table(offsets_df), split_cols)
    return joined_df.selectExpr(
        "file_path", "file_id", "row + shift AS line_no", "value AS line"
    )


def _classify_lines(lines_df: DataFrame) -> DataFrame:
    """Flag lines that are a complete record (``whole``), or can start (``opens``) or end (``closes``) a multiline one."""
    return lines_df.select(
        "file_path",
        "file_id",
        "line_no",
        F.col("line").rlike(_WHOLE_RECORD).alias("whole"),
        F.col("line").rlike(_ENDS_INSIDE_QUOTES).alias("opens"),
        F.concat(F.lit('"'), "line").rlike(_WHOLE_RECORD).alias("closes"),
    )


def _group_multiline_records(boundary_lines_df: DataFrame) -> DataFrame:
    """Return (file_id, line_no, first_line) for every line of a multiline record.

    A line that can only open or only close a record leaves the quote state known. From there, each line that can
    do both toggles the state.
    """
    numbered_df = materialize(
        with_row_number(boundary_lines_df, ["line_no"], ["file_id"])
    )
    unquoted_position = F.expr("if(opens = closes, 0, position - int(opens))")
    last_unquoted_df = with_running_max(
        numbered_df, ["file_id"], ["position"], unquoted_position
    )
    quote_state_df = last_unquoted_df.withColumn(
        "outside", F.expr("(position - coalesce(max_before, 0)) % 2 = 1")
    )
    transitions_df = materialize(
        quote_state_df.filter("if(outside, opens, closes)").select(
            "file_id", "line_no", "outside"
        )
    )
    spans_df = with_bounded_window(
        transitions_df,
        ["file_id"],
        ["line_no"],
        lambda window: {"last_line": F.lead("line_no").over(window)},
        after=1,
    )
    return spans_df.filter(
        f"outside AND last_line - line_no < {MAX_RECORD_LINES}"
    ).selectExpr(
        "file_id",
        "line_no AS first_line",
        "explode(sequence(line_no, last_line)) AS line_no",
    )


def _raise_if_malformed(records_df: DataFrame) -> None:
    if (
        malformed_record := records_df.filter("NOT whole")
        .orderBy("file_id", "line_no")
        .first()
    ):
        reason = (
            "a quote that is never closed"
            if malformed_record.opens
            else "a stray quote or a lone carriage return"
        )
        raise DamagedFileError(
            f"Line {malformed_record.line_no + 1} of {malformed_record.file_path} has {reason}."
        )
