"""Read and write CSV files: UTF-8, one header line, positional fields, quotes escaped by doubling."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.functions.text import or_empty
from gleanhouse.operators.ordering import number_presorted_rows
from gleanhouse.schemas import Table
from gleanhouse.session import map_concurrently
from gleanhouse.sources.filesystem import read_first_line

CRLF = "\r\n"
# Split large datasets into multiple files so that no single task has to process all the records.
RECORDS_PER_FILE = 250_000

_VERBATIM_OPTIONS = {
    "escape": '"',
    # Defaults to NUL, which would drop any NUL that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Match a line with no unterminated quoted fields.
_CLOSED_FIELD_PATTERN = r"""(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+"""
_COMPLETE_RECORD_PATTERN = rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"


def read_csv_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    multi_line: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Read CSV files with a table's schema, preserving values verbatim. Null strings become ''.

    Each file may use LF or CRLF line endings. Large files are split across tasks, so a line break
    inside a field raises an error. ``multi_line`` allows them, but reads each file in a single
    task. ``numbered`` adds a 1-based ``seq_no``, ordered by file path and position, without a shuffle.
    """
    if multi_line:
        df = _read_whole_files(spark, folder, table)
        df = number_presorted_rows(df, ["file_path"]) if numbered else df
    else:
        error_message = F.format_string(
            "A field in %s spans lines; load with multi_line.", "file_path"
        )
        line = F.col("line")
        validated_line = F.when(line.rlike(_COMPLETE_RECORD_PATTERN), line).otherwise(
            F.raise_error(error_message)
        )
        record = F.from_csv(validated_line, table.schema, _VERBATIM_OPTIONS)
        df = _read_numbered_lines(spark, folder).withColumn("record", record)[
            ["seq_no", "record.*"]
        ]
    return df.select(*table.columns, *["seq_no"] * numbered).fillna("")


def write_csv_table(df: DataFrame, folder: str) -> None:
    """Write rows to a new folder as CSV files that round-trip through ``read_csv_table``."""
    options = {"header": True, "emptyValue": "", "maxRecordsPerFile": RECORDS_PER_FILE}
    df.write.options(**options, **_VERBATIM_OPTIONS).csv(folder)


def read_numbered_csv(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> DataFrame:
    """Parse each line into string ``fields``, with a 1-based ``seq_no`` in file path and line order.

    Extra fields are ignored, missing fields are null, and malformed quoting affects only that line.
    """
    record = F.from_csv(
        "line", ", ".join(f"{name} string" for name in fields), _VERBATIM_OPTIONS
    )
    return (
        _read_numbered_lines(spark, folder)
        .withColumn("record", record)
        .select("seq_no", "record.*")
    )


def write_csv_lines(
    lines_df: DataFrame, folder: str, lines_per_file: int = RECORDS_PER_FILE
) -> None:
    """Restore archived ``(file_name, line_no, raw_line)`` rows as CRLF files in a new folder.

    Large files are split into chunks, and chunks after the first get an empty header line. Each
    chunk is written to a subfolder, numbered to preserve the original line order.
    """
    is_header = F.col("line_no") == 1
    chunk_index = F.floor(F.col("line_no") / lines_per_file).alias("part")
    chunks_df = lines_df.groupBy("file_name", chunk_index).agg(
        F.max(F.when(is_header, F.col("raw_line"))).alias("header"),
        F.collect_list(F.when(~is_header, F.struct("line_no", "raw_line"))).alias(
            "body"
        ),
    )
    files_df = chunks_df.orderBy("file_name", "part").select(
        F.format_string("%020d", F.monotonically_increasing_id()).alias("piece"),
        F.concat_ws(CRLF, or_empty("header"), F.sort_array("body")["raw_line"]).alias(
            "content"
        ),
    )
    files_df.write.partitionBy("piece").text(folder, lineSep=CRLF)


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and number lines, skipping headers and empty lines. Large files are split across tasks."""
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        _decode_path(F.col("_metadata.file_path")).alias("file_path"),
        "_metadata.file_block_start",
        _strip_trailing_cr("value").alias("line"),
    )
    split_keys = ["file_path", "file_block_start"]
    is_first_split = F.col("file_block_start") == 0
    return number_presorted_rows(
        lines_df, split_keys, counted=F.col("line") != "", has_header=is_first_split
    )


def _read_whole_files(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read multiline records with their ``file_path``, detecting line endings from each header."""
    file_path = _decode_path(F.input_file_name()).alias("file_path")
    # Setting lineSep to CRLF would make the parser rewrite CRLFs inside fields as well.
    reader = spark.read.schema(table.schema).options(
        header=True, multiLine=True, lineSep="\n"
    )
    df = reader.options(**_VERBATIM_OPTIONS).csv(folder).select("*", file_path)

    # Read the headers directly: a Spark scan cannot stop after them and would reread all the data.
    files = df.inputFiles()
    crlf_flags = map_concurrently(
        spark, lambda file: read_first_line(spark, file).endswith("\r"), files
    )
    crlf_files = [
        unquote(file) for file, has_crlf in zip(files, crlf_flags) if has_crlf
    ]
    if not crlf_files:
        return df
    is_crlf_file = F.col("file_path").isin(crlf_files)
    columns = list(table.columns)

    def is_last_field(index: int) -> Column:
        return F.concat_ws("", F.lit(""), *columns[index + 1 :]) == ""

    def has_line_ending_cr(index: int) -> Column:
        return (
            is_crlf_file & F.col(columns[index]).endswith("\r") & is_last_field(index)
        )

    is_blank_line = (
        is_crlf_file & F.concat_ws("", columns[0]).isin("", "\r") & is_last_field(0)
    )
    return df.where(~is_blank_line).withColumns(
        {
            name: F.when(has_line_ending_cr(index), _strip_trailing_cr(name)).otherwise(
                F.col(name)
            )
            for index, name in enumerate(columns)
            if table.columns[name] == "string"
        }
    )


def _strip_trailing_cr(column: str) -> Column:
    stripped = F.left(column, F.length(column) - 1)
    return F.when(F.col(column).endswith("\r"), stripped).otherwise(F.col(column))


def _decode_path(path: Column) -> Column:
    """Decode Spark's percent-encoded file paths, since the encoding changes their sort order."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
