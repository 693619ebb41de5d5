"""Read and write Parquet tables for inputs, outputs and intermediate results."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.sources import storage

# A Parquet file up to ROW_GROUP_BYTES usually has a single row group, which only one task can read.
# Below MIN_BYTES_PER_TASK, the overhead of an extra task outweighs the gain in parallelism.
ROW_GROUP_BYTES = 128 * 2**20
MIN_BYTES_PER_TASK = 384 * 2**10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising ``FileNotFoundError`` if it is missing."""
    path = table_path(data_dir, name)
    storage.require_paths(spark, "input table", path)
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, after checking that all of them exist."""
    storage.require_paths(
        spark, "input table", *(table_path(data_dir, name) for name in names)
    )
    return [read_table(spark, data_dir, name) for name in names]


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from a single small file to parallelize expensive per-row work.

    Larger inputs are already split on read, so they are returned without a shuffle.
    """
    # Keep the file list in the JVM: a large table has too many paths to fetch one by one over Py4J.
    input_files = df._jdf.inputFiles()
    return (
        repartition_small_file(df, unquote(input_files[0]))
        if len(input_files) == 1
        else df
    )


def repartition_small_file(df: DataFrame, file_path: str) -> DataFrame:
    """Like :func:`repartition_small_input`, but with an explicit source file, e.g. for a streaming DataFrame."""
    file_size = storage.size_in_bytes(df.sparkSession, file_path)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, file_size // MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and file_size <= ROW_GROUP_BYTES
        else df
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing output, and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(df.columns) if partition_by else stored_df


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so later passes neither recompute nor lose the result."""
    return write_table(df, f"{storage.create_scratch_dir(df.sparkSession)}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserves the partitions and their row order, which training depends on."""
    shared_dir = storage.get_shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow to avoid running Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
