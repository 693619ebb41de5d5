"""Exact key lookups from Python UDFs against a table that is too large to broadcast.

Rows are hash-partitioned into blocks, and each block requests each key it needs once. Even a hot key therefore
reaches the join at most once per block, and a task holds only one block and its matching lookup rows in memory.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from emberline.execution import get_shuffle_partitions

# Blocks are assigned to tasks by hash, so several blocks per task are needed to balance the load.
BLOCKS_PER_TASK = 4


def map_with_lookups(
    values: DataFrame,
    lookup_table: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray | pa.Array],
    map_block: Callable[[pa.Array, pa.Table], pa.Table],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply ``map_block`` to each block of texts and the ``lookup_table`` rows whose ``key`` ``extract_keys`` returns."""
    values = values.toDF("value")
    n_bytes = values.agg(F.sum(octet_length("value"))).first()[0] or 0
    n_blocks = max(
        BLOCKS_PER_TASK * get_shuffle_partitions(values.sparkSession),
        n_bytes // block_bytes + 1,
    )
    key_input, map_input = (
        values.select(
            col("value").alias("value"),
            pmod(xxhash64("value"), lit(n_blocks)).alias("block"),
        )
        for _ in range(2)
    )

    def build_key_requests(rows: pa.Table) -> pa.Table:
        keys = extract_keys(rows["value"].combine_chunks())
        return pa.table({"block": pa.repeat(rows["block"][0], len(keys)), "key": keys})

    def process_block(rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return map_block(rows["value"].combine_chunks(), lookup_rows)

    requested_keys = key_input.groupBy("block").applyInArrow(
        build_key_requests, f"block long, key {dict(lookup_table.dtypes)['key']}"
    )
    matched_rows = requested_keys.join(lookup_table, "key")
    return (
        map_input.groupBy("block")
        .cogroup(matched_rows.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
