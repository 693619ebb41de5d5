"""Helpers for reading job output and comparing it with expected results."""

import csv
import json
import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def collect_as_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df, key):
    """Collect a DataFrame as row dicts indexed by ``key``, asserting that the key is unique."""
    rows = collect_as_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def table(data_dir, name):
    return read_parquet_rows(f"{data_dir}/{name}.parquet")


def read_parquet_rows(path):
    return pq.read_table(path).to_pylist()


def read_csv_rows(directory):
    rows = []
    for path in sorted(Path(directory).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_text_lines(directory):
    return [
        line.decode()
        for path in sorted(Path(directory).glob("part-*"))
        for line in path.read_bytes().splitlines()
    ]


def read_json_lines(directory):
    return [json.loads(line) for line in read_text_lines(directory)]


def read_json_file(path):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_as_dicts(df.select(function(df["value"]).alias("result")))
    ]


def run_duckdb_query(sql, data_dir, *override_paths):
    """Run a DuckDB query over the tables in ``data_dir``. Tables in ``override_paths`` replace those of the same name."""
    with duckdb.connect() as connection:
        for path in *Path(data_dir).glob("*.parquet"), *map(Path, override_paths):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def is_close(found, expected):
    """Compare nested values for equality, with a tolerance for floating-point error."""
    if isinstance(found, dict) and isinstance(expected, dict):
        return found.keys() == expected.keys() and all(
            is_close(found[key], expected[key]) for key in found
        )
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected


def assert_same_rows(found, expected):
    """Assert that two lists of dicts match, ignoring row order. Non-float scalars must uniquely identify each row."""

    def sort_key(row):
        return repr(
            [
                value
                for value in row.values()
                if not isinstance(value, float | list | dict)
            ]
        )

    assert len(found) == len(expected)
    for found_row, expected_row in zip(
        sorted(found, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert list(found_row) == list(expected_row)
        assert {
            name: (found_row[name], expected_row[name])
            for name in found_row
            if not is_close(found_row[name], expected_row[name])
        } == {}
