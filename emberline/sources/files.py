"""Readers and writers for CSV and JSON Lines files."""

import csv
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from emberline.functions.columns import quote
from emberline.functions.text import BYTE_ORDER_MARK, CSV_NULL_TOKENS
from emberline.operators.ordering import with_cumulative_sums
from emberline.operators.wide import transform_text_columns
from emberline.schema import ROW_ID
from emberline.sources import storage
from emberline.sources.tables import materialize

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads both missing values and nullValue as null. A value found in no file keeps a quoted "" distinct from null.
_UNMATCHABLE_SENTINEL = uuid.uuid4().hex
MAX_HEADER_LINES = 100


def file_format(spark: SparkSession, path: str) -> str:
    """Infer ``csv``, ``jsonl``, ``json`` or ``parquet`` from the extension of a file or of a directory's files."""
    storage.require_paths(spark, "input", path)
    formats_by_extension = {
        "csv": "csv",
        "jsonl": "jsonl",
        "txt": "jsonl",
        "json": "json",
    }
    for extension, format_name in formats_by_extension.items():
        if path.endswith(f".{extension}") or storage.exists(
            spark, f"{path}/*.{extension}"
        ):
            return format_name
    return "parquet"


def write_csv(
    rows: DataFrame, path: str, *partition_by: str, whole_seconds: bool = False
) -> None:
    """Write UTF-8 CSV files with a header, overwriting any existing output."""
    timestamp_format = (
        "yyyy-MM-dd HH:mm:ss" if whole_seconds else "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer = rows.write.options(**_CSV_DIALECT, timestampNTZFormat=timestamp_format)
    writer.save(path, "csv", "overwrite", partition_by or None)


def to_reader_paths(file_paths: Iterable[str]) -> list[str]:
    """URL-decode ``_metadata.file_path`` values and escape glob characters so readers treat them literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in file_paths]


def read_lines_with_position(
    spark: SparkSession, path: str | list[str], **options: str
) -> DataFrame:
    """Read each line as ``value``, with its source ``file`` and a ``place`` sort key giving its order in the file."""
    position = struct(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("at"),
    )
    lines = spark.read.text(path, **options)
    return lines.select(
        "value", col("_metadata.file_path").alias("file"), position.alias("place")
    )


def _read_csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read non-empty lines. ``odd`` flags an odd quote count, meaning the line opens or closes a multiline field."""
    lines = read_lines_with_position(spark, path, lineSep="\n").filter(
        col("value").rlike(r"[^\r]")
    )
    n_quotes = when(
        col("value").contains('"'), regexp_count("value", lit('"'))
    ).otherwise(0)
    return lines.withColumn("odd", n_quotes % 2)


def _find_multiline_headers(lines: DataFrame) -> DataFrame:
    """Reassemble the ``header`` of each file whose column names contain line breaks."""
    window = Window.partitionBy("file").orderBy("place")
    head_df = lines.withColumn("number", row_number().over(window)).filter(
        col("number") <= MAX_HEADER_LINES
    )
    headers = (
        head_df.withColumn("is_closed", F.sum("odd").over(window) % 2 == 0)
        .groupBy("file")
        .agg(
            sort_array(collect_list(struct("number", "value"))).alias("lines"),
            F.min(when(col("is_closed"), col("number"))).alias("n_lines"),
        )
    )
    header = array_join(F.slice("lines.value", 1, col("n_lines")), "\n")
    return headers.withColumns({"header": header, "multiline": lit(True)})


def _detect_csv_layouts(spark: SparkSession, path: str) -> list[Row]:
    """Group ``files`` by raw ``header`` and ``multiline`` flag, and return the groups sorted by file name.

    Scans the input once. Only files with a multiline header are read a second time.
    """

    def collect_layouts(df: DataFrame) -> list[Row]:
        return (
            df.groupBy("header", "multiline")
            .agg(sort_array(collect_list("file")).alias("files"))
            .collect()
        )

    is_multiline = expr(
        r"odd = 1 OR (contains(value, '\r') AND value RLIKE '\r(?!\\z)')"
    )
    # With ``collect_set``, Spark uses hash aggregation for the string header. With ``bool_or`` it would sort all lines.
    aggs = min_by("value", "place").alias("header"), array_max(
        collect_set(is_multiline)
    ).alias("multiline")
    candidates = collect_layouts(
        _read_csv_lines(spark, path).groupBy("file").agg(*aggs)
    )
    layouts = [layout for layout in candidates if layout.header.count('"') % 2 == 0]
    if files_to_rescan := [
        file
        for layout in candidates
        if layout.header.count('"') % 2
        for file in layout.files
    ]:
        layouts += collect_layouts(
            _find_multiline_headers(
                _read_csv_lines(spark, to_reader_paths(files_to_rescan))
            )
        )
    return sorted(layouts, key=lambda row: row.files)


def _read_files_with_layout(
    spark: SparkSession, layout: Row, names: Sequence[str] | None
) -> DataFrame:
    """Read the files that share a layout, taking column names from ``names`` if given, otherwise from the header."""
    if layout.header is None:
        raise ValueError(
            f"the header of {layout.files[0]} does not end within {MAX_HEADER_LINES} lines"
        )
    options = _CSV_DIALECT | {
        "mode": "FAILFAST",
        "nullValue": _UNMATCHABLE_SENTINEL,
        "multiLine": layout.multiline,
    }
    if layout.multiline:
        # An explicit line separator stops the parser from normalizing line breaks inside quoted fields.
        options["lineSep"] = "\r\n" if layout.header.endswith("\r") else "\n"
    raw_names = next(csv.reader([layout.header.removeprefix(BYTE_ORDER_MARK)]))
    # Append the column index to empty and duplicate names, matching Spark's CSV reader.
    counts = Counter(name.lower() for name in raw_names)
    header = [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(raw_names)
    ]
    names = list(names or header)
    if header[:1] == [ROW_ID] and ROW_ID not in names:
        names.insert(0, ROW_ID)
    if len(names) != len(header):
        raise ValueError(
            f"{layout.files[0]} has {len(header)} columns, but {len(names)} names are declared"
        )
    schema = StructType([StructField(name, StringType()) for name in names])
    return spark.read.options(**options).csv(to_reader_paths(layout.files), schema)


def read_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    *,
    null_tokens: Sequence[str] = CSV_NULL_TOKENS,
) -> DataFrame:
    """Read CSV files verbatim into string columns, with a bigint ``row_no``.

    ``names`` overrides the header by position and may omit a leading ``row_no``; otherwise, columns are matched
    across files by name. If the files have no ``row_no``, rows are numbered in read order. A header or row with the
    wrong column count fails the read. Values that exactly match one of ``null_tokens`` become null.

    Each file is read with its own line separator and is split across tasks unless it contains a multiline field.
    """
    storage.require_paths(spark, "input", path)
    dfs = [
        _read_files_with_layout(spark, layout, names)
        for layout in _detect_csv_layouts(spark, path)
    ]
    if not dfs:
        raise ValueError(f"{path} has no header")
    columns = dfs[0].columns
    if mismatched_columns := {
        name for df in dfs for name in set(df.columns) ^ set(columns)
    }:
        raise ValueError(
            f"only some files of {path} have the columns {sorted(mismatched_columns)}"
        )
    if ROW_ID in columns:
        rows = reduce(lambda rows, df: rows.unionByName(df), dfs).withColumn(
            ROW_ID, col(ROW_ID).cast("bigint")
        )
    else:
        rows = number_file_rows(dfs, ROW_ID).select(ROW_ID, *map(quote, columns))
    data_columns = [name for name in columns if name != ROW_ID] if null_tokens else []
    return transform_text_columns(
        rows, data_columns, lambda column: when(~column.isin(*null_tokens), column)
    )


def read_csv_or_table(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Read CSV files with :func:`read_csv`, and anything else as a Parquet table."""
    if file_format(spark, path) == "csv":
        return read_csv(spark, path, **csv_options)
    return spark.read.parquet(path)


def number_file_rows(source_dfs: Sequence[DataFrame], id_column: str) -> DataFrame:
    """Union DataFrames read directly from files and assign sequential row numbers in file name order.

    Adds ``id_column`` (1-based across all files), ``file_name`` and ``line_no`` (1-based within each file).
    Each task numbers the file splits it reads, so computing global offsets needs only one row count per split.
    """
    split_key = struct(
        col("_metadata.file_path"), col("_metadata.file_block_start")
    ).alias("_split")
    rows = reduce(
        lambda rows, df: rows.unionByName(df),
        (source_df.select("*", split_key) for source_df in source_dfs),
    )
    indexed_df = materialize(rows.withColumn("_at", monotonically_increasing_id()))
    splits = indexed_df.groupBy("_split").agg(
        count("*").alias("size"), F.min("_at").alias("first")
    )
    splits = materialize(
        splits.orderBy("_split").withColumn("place", monotonically_increasing_id())
    )
    file_cumsum = F.sum("size").over(
        Window.partitionBy("_split.file_path").orderBy("place")
    )
    last_row_id = col("size") + col("first") - 1
    offsets = with_cumulative_sums(splits, "place", {"overall": col("size")}).select(
        "_split",
        (col("overall") - last_row_id).alias("_overall"),
        (file_cumsum - last_row_id).alias("_in_file"),
    )
    numbered_df = indexed_df.join(offsets, "_split").select(
        (col("_at") + col("_overall")).alias(id_column),
        col("_split.file_path").alias("file_name"),
        (col("_at") + col("_in_file")).alias("line_no"),
        "*",
    )
    return numbered_df.drop("_split", "_at", "_overall", "_in_file")


def write_json_lines(rows: DataFrame, json_column: Column | str, path: str) -> None:
    """Write each row's ``json_column`` string as one line, overwriting any existing output."""
    rows.select(json_column).write.mode("overwrite").text(path)
