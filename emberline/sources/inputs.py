"""Readers for each input dataset, from either a Parquet table or its raw source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    min_by,
    when,
)

from emberline.functions.documents import as_integer, field, with_parsed_json
from emberline.functions.names import require_columns
from emberline.functions.numbers import parse_number
from emberline.functions.text import drop_byte_order_mark, trim
from emberline.operators.ordering import rank_rows
from emberline.operators.reports import (
    parse_report_lines,
    report_file_entries,
    typed_reports,
)
from emberline.schema import CHURN_LABEL, SCHEMAS
from emberline.sources.files import (
    file_format,
    number_file_rows,
    read_lines_with_position,
    read_csv_or_table,
    to_reader_paths,
)


def read_policies(spark: SparkSession, path: str) -> DataFrame:
    """Read the policy export, lowercasing column names and casting a string label to int. Other values stay raw."""
    df = _lowercase_column_names(read_csv_or_table(spark, path, null_tokens=()))
    if dict(df.dtypes).get(CHURN_LABEL) == "string":
        label = parse_number(col(CHURN_LABEL))
        df = df.withColumn(CHURN_LABEL, when(label % 1 == 0, label.try_cast("int")))
    return df


def read_churn_scores(
    spark: SparkSession, path: str, key_column: str | None = None
) -> DataFrame:
    """Read churn scores. If given, ``key_column`` (case-insensitive) is cast to string and used as ``customer_id``."""
    df = _lowercase_column_names(read_csv_or_table(spark, path))
    require_columns(
        df.columns,
        ["p_churn", "top_reasons", *([key_column.lower()] if key_column else [])],
        path,
    )
    if key_column:
        df = df.withColumn("customer_id", col(key_column.lower()).cast("string"))
    return df.withColumn("p_churn", col("p_churn").try_cast("double"))


def read_requests(
    spark: SparkSession, path: str, kind: str, id_column: str = "request_id"
) -> DataFrame:
    """Read JSON requests or results of one kind from Parquet, JSON Lines or single-document ``.json`` files.

    Documents from raw files are numbered in read order. If none has a ``case_id`` key, that number is used as the
    case ID. Otherwise, missing case IDs stay null, since a generated ID could collide with a real one.
    """
    input_format = file_format(spark, path)
    if input_format == "parquet":
        return spark.read.parquet(path).filter(col("kind") == kind)
    raw_df = spark.read.text(path, wholetext=input_format == "json").filter(
        trim(col("value")) != ""
    )
    numbered_df = number_file_rows([raw_df], id_column).withColumn(
        "body", drop_byte_order_mark(col("value"))
    )
    parsed_df = with_parsed_json(numbered_df, col("body"))
    document = col("document")
    has_no_case_ids = parsed_df.filter(field(document, "case_id").isNotNull()).isEmpty()
    return parsed_df.select(
        id_column,
        (
            col(id_column)
            if has_no_case_ids
            else as_integer(field(document, "case_id"))
        ).alias("case_id"),
        lit(kind).alias("kind"),
        field(document, "sent_at").try_cast("timestamp_ntz").alias("sent_at"),
        "body",
    )


def read_results(spark: SparkSession, risk_path: str, churn_path: str) -> DataFrame:
    """Read the risk and churn scorer results and union them into one DataFrame of messages."""
    risk_df = read_requests(spark, risk_path, "risk", "message_id")
    return risk_df.unionByName(read_requests(spark, churn_path, "churn", "message_id"))


def read_chats(spark: SparkSession, path: str) -> DataFrame:
    """Read chats from a Parquet table or JSON Lines files.

    Existing IDs are preserved. A line without one is assigned its position in read order plus the maximum existing ID.
    A line that doesn't match the declared schema becomes a chat without messages, which downstream jobs reject.
    """
    if file_format(spark, path) == "parquet":
        return spark.read.parquet(path)
    chats = spark.read.schema(SCHEMAS["chat_examples"]).json(path)
    n_missing_ids, max_id = chats.agg(
        count_if(isnull("example_id")), F.max("example_id")
    ).first()
    if not n_missing_ids:
        return chats
    example_id = coalesce("example_id", col("position") + (max_id or 0)).alias(
        "example_id"
    )
    return number_file_rows([chats], "position").select(example_id, "messages")


def read_reports(
    spark: SparkSession, path: str, text_key: str | None = None
) -> DataFrame:
    """Read typed report records from a Parquet table of raw lines, or from JSON Lines or JSON array files.

    The format is detected from the start of each file. JSON Lines files are split across tasks; an array is parsed
    whole and must fit in one task's memory. See :func:`emberline.operators.reports.typed_reports` for ``text_key``.
    """
    if file_format(spark, path) == "parquet":
        return parse_report_lines(spark.read.parquet(path), text_key)
    array_paths = _find_json_array_files(spark, path)
    lines = number_file_rows(
        [spark.read.text(path).filter(~col("_metadata.file_path").isin(array_paths))],
        "line_id",
    )
    jsonl_reports = parse_report_lines(
        lines.withColumnRenamed("value", "line"), text_key
    )
    if not array_paths:
        return jsonl_reports
    files_df = spark.read.text(to_reader_paths(array_paths), wholetext=True)
    entries = report_file_entries(
        files_df.selectExpr("_metadata.file_path AS file_name", "value AS content")
    )
    array_reports = typed_reports(entries, text_key).drop("file_format", "report_no")
    all_reports = (
        jsonl_reports.filter("status != 'skipped'")
        .drop("line_id")
        .unionByName(array_reports)
    )
    return rank_rows(all_reports, [asc("file_name"), asc("line_no")], "line_id")


def _find_json_array_files(spark: SparkSession, path: str) -> list[str]:
    text = trim(drop_byte_order_mark(col("value")))
    starts_with_array = min_by(text.startswith("["), "place").alias("opens_array")
    files_df = (
        read_lines_with_position(spark, path)
        .filter(text != "")
        .groupBy("file")
        .agg(starts_with_array)
    )
    return [row.file for row in files_df.filter("opens_array").collect()]


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))
