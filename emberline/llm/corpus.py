"""Shared helpers for corpus operators: word splitting, deduplication by id and checkpointing."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract_all,
    struct,
    to_json,
)

from emberline.sources.tables import materialize

log = logging.getLogger(__name__)

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null ``key``, for operators whose results refer to rows by id.

    Drops rows with a null id and, among duplicates, keeps the row whose JSON form sorts last. The number of dropped
    rows is logged. The check reads only the ids, so a table with unique, non-null ids is returned unshuffled.
    """
    n_rows, n_ids = df.agg(count("*"), count_distinct(key)).first()
    if n_rows == n_ids:
        return df
    log.warning(
        "%d rows are left out because their %s is null or repeated", n_rows - n_ids, key
    )
    non_null = df.filter(col(key).isNotNull()).select(struct("*").alias("row"))
    return (
        non_null.groupBy(col("row")[key])
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as the query ends."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def checkpoint_stage(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its upstream shuffle files.

    After executor loss, at most the current step is recomputed. Local disks hold one step's shuffle files at a time.
    """
    with dropping_shuffle_files(df.sparkSession):
        return materialize(df)
