"""Directory and small-file utilities for the cluster's shared storage, using the Hadoop FileSystem API."""

import json
import logging
import os
import uuid
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Where it is unset, a local session takes the folder in the environment variable ``EMBERLINE_LOCAL_DIR``. Failing
    that, a folder in the session's warehouse serves, unless that is one machine's disk in a cluster.
    """
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if is_local and not shared_dir:
        shared_dir = os.environ.get("EMBERLINE_LOCAL_DIR")
    if shared_dir:
        return shared_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir.rstrip('/')}/checkpoints"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this job run under the shared directory."""
    resolved_dir = (
        out_dir or f"{get_shared_dir(spark)}/emberline/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, resolved_dir)
    return resolved_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory on shared storage for intermediate tables. It is deleted on application exit."""
    path = f"{get_shared_dir(spark)}/emberline/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. ``path`` may be a glob pattern."""
    return last_glob_match(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_paths(spark: SparkSession, description: str, *paths: str) -> None:
    """Check that all paths exist, raising a ``FileNotFoundError`` that lists every missing one."""
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"{description} not found: {', '.join(missing_paths)}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a data file is added, removed or rewritten. Only metadata is read."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return "{}/{}".format(
        *files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


class ManagedFiles:
    """Tracks the files and directories its owner creates, and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        """Register a path that is about to be written. It must not exist yet."""
        if exists(self._spark, path):
            raise FileExistsError(path)
        self._paths.add(path)
        return path

    def keep_only(self, paths_to_keep: set[str]) -> None:
        """Delete all registered paths that are not in ``paths_to_keep``."""
        for path in self._paths - paths_to_keep:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
        self._paths &= paths_to_keep


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. A new file is written to a temporary path and renamed once complete."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    is_new = not fs.exists(hadoop_path)
    write_path = (
        hadoop_path.suffix(f".{uuid.uuid4().hex}.draft") if is_new else hadoop_path
    )
    stream = fs.create(write_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if is_new and not fs.rename(write_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    require_paths(spark, "saved artifact", path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json_record(spark: SparkSession, path: str, record: Any) -> None:
    """Write settings, fitted parameters or metrics as a JSON file."""
    write_bytes(
        spark,
        path,
        json.dumps(record, ensure_ascii=False, indent=1, default=str).encode(),
    )


def read_json_record(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json_record`."""
    return json.loads(read_bytes(spark, path))


def report(spark: SparkSession, out_dir: str, **metrics: Any) -> None:
    """Log a job's metrics and write them to its ``summary.json``."""
    log.info("%s: %s", out_dir, metrics)
    write_json_record(spark, f"{out_dir}/summary.json", metrics)
