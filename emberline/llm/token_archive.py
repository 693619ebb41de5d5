"""Compressed binary archives of a corpus's token ids, ordered by ``doc_id``.

An archive is a directory containing:

- ``manifest.json``: the format, the totals, and the frequency table shared by all blocks. It is written last, so
  its presence marks the archive as complete.
- ``frames/``: one file per id range, named in ascending order. A *frame* holds consecutive complete documents: the
  corpus offset ``start`` of its first token, its ``doc_ids`` and their ``lengths``, and the token ids encoded as
  :mod:`emberline.llm.rans` ``blocks``. Frames are stored as uncompressed Parquet rows, which lets Spark commit the
  files on any storage backend and lets readers seek to an offset by ``start``.
"""

import math
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from emberline.execution import get_shuffle_partitions
from emberline.llm import batches, rans
from emberline.llm.corpus import deduplicate_by_id, checkpoint_stage
from emberline.llm.segments import SegmentEncoder, pack
from emberline.operators.ordering import with_range_bucket
from emberline.sources import storage

FORMAT = "emberline-rans-1"
FRAMES_SCHEMA = (
    "start long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
)
MAX_VOCABULARY = 2**20
SEPARATOR = "^"
WORDS_PER_CALL = 256
# Frames are megabytes each, so the Parquet writer must check its buffer size after every row.
FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def _encode_words(tokenizer: Tokenizer, segments: list[str]) -> Iterator[bytes]:
    """Yield the packed token ids of each segment. Requires a tokenizer that discards whitespace.

    Per-call overhead exceeds the cost of tokenizing a word, so segments are batched into one string, joined by a
    rare separator token.
    """

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    (separator_id, *extra_ids), ids_with_whitespace = encode(
        [SEPARATOR, f" \n {SEPARATOR} "]
    )
    if extra_ids or ids_with_whitespace != [separator_id]:
        raise ValueError("by_word needs a tokenizer that drops white space")
    for batch in map(list, batched(segments, WORDS_PER_CALL)):
        ids = np.array(encode([f" {SEPARATOR} ".join([*batch, ""])])[0], np.int32)
        ends, packed = np.flatnonzero(ids == separator_id) * ids.itemsize, ids.tobytes()
        if len(ends) == len(batch):
            yield from (
                packed[prev_end + ids.itemsize : end]
                for prev_end, end in pairwise([-ids.itemsize, *ends.tolist()])
            )
        else:
            yield from map(pack, encode(batch))


def _build_hf_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # Each Spark task has one core, so tokenizer threads would only add memory overhead and contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        return SegmentEncoder(partial(_encode_words, tokenizer), added_tokens).encode

    def encode(texts: pa.Array) -> pa.ListArray:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))

    return encode


def hf_token_ids(
    text: Column, tokenizer_json: str, end_id: int | None = None, by_word: bool = False
) -> Column:
    """Tokenize a text column with Hugging Face ``tokenizers``, without special tokens, appending ``end_id`` if given.

    ``by_word`` tokenizes each distinct word once per worker. It is several times faster, and produces the same ids
    for tokenizers that discard whitespace and split letters from punctuation. Null text is treated as empty.
    """
    get_encoder = batches.cache_per_worker(
        partial(_build_hf_encoder, tokenizer_json, by_word)
    )

    @batches.batch_udf("array<int>")
    def tokenize(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = get_encoder()
        for texts in slices:
            ids, offsets = batches.flatten_lists(encode(texts.fill_null("")))
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield batches.as_lists(ids, offsets)

    return tokenize(text)


def _packed(ids: Column, vocab_size: int, id_dtype: np.dtype) -> Column:
    """Pack token ids into a single binary value, which is far cheaper to store and shuffle than an array."""

    @batches.batch_udf("binary")
    def pack_ids(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in slices:
            values, offsets = batches.flatten_lists(id_lists)
            if len(values) and not 0 <= values.min() <= values.max() < vocab_size:
                raise ValueError(f"token ids must lie between 0 and {vocab_size - 1}")
            yield batches.as_binaries(values.astype(id_dtype), offsets)

    return pack_ids(ids)


def _count_ids(docs: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    """Count the occurrences of each token id, pre-aggregating within each partition."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for packed in (
            packed
            for batch in record_batches
            for packed in batches.iter_slices(batch["packed"])
        ):
            counts += np.bincount(
                batches.raw_bytes(packed)[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        docs.select("packed")
        .mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_frames(
    docs: DataFrame,
    frequencies: np.ndarray,
    id_dtype: np.dtype,
    n_shards: int,
    frame_ids: int,
) -> DataFrame:
    """Range-partition documents into sorted shards and encode them as frames.

    A frame holds a shard's documents that start within the same interval of ``frame_ids`` tokens.
    """
    sharded = with_range_bucket(docs, "doc_id", "shard", n_shards)
    shard_sizes = dict(sharded.groupBy("shard").sum("length").collect())
    shard_starts = batches.lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(n_shards)]
    ).tolist()
    schema = to_arrow_schema(StructType.fromDDL(FRAMES_SCHEMA))

    def iter_docs_with_offsets(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        offset = 0
        for batch in record_batches:
            for shard, doc_id, packed in zip(*batch.to_pydict().values(), strict=True):
                yield shard_starts[shard] + offset, doc_id, np.frombuffer(
                    packed, id_dtype
                )
                offset += len(packed) // id_dtype.itemsize

    def encode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = rans.RansCodec(frequencies)
        for _, frame_docs in groupby(
            iter_docs_with_offsets(record_batches), key=lambda doc: doc[0] // frame_ids
        ):
            starts, doc_ids, ids = zip(*frame_docs, strict=True)
            frame = (
                starts[0],
                doc_ids,
                list(map(len, ids)),
                codec.encode(np.concatenate(ids)),
            )
            yield pa.record_batch([[field] for field in frame], schema)

    shards = sharded.select("shard", "doc_id", "packed").repartitionById(
        n_shards, "shard"
    )
    return shards.sortWithinPartitions("doc_id").mapInArrow(
        encode_partition, FRAMES_SCHEMA
    )


def write_archive(
    docs: DataFrame,
    ids: Column,
    vocab_size: int,
    path: str,
    frame_ids: int = 2**21,
    ids_per_shard: int = 2**29,
) -> None:
    """Write each document's ``ids`` to a new archive, with about ``frame_ids`` per frame and ``ids_per_shard`` per file.

    ``ids`` is evaluated once per row. A null or empty array is stored as a zero-length document, arrays are never
    truncated, and a null or out-of-vocabulary token id fails the job. Other columns are ignored, empty input produces
    an empty archive, and null or duplicate document ids are handled by :func:`emberline.llm.corpus.deduplicate_by_id`.
    An existing archive is never overwritten.
    """
    if not 0 < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"vocab_size must lie between 1 and {MAX_VOCABULARY}")
    spark = docs.sparkSession
    id_dtype = np.min_scalar_type(vocab_size - 1)
    docs = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), _packed(ids, vocab_size, id_dtype).alias("packed")
    )
    docs = checkpoint_stage(
        docs.withColumn("length", expr(f"length(packed) DIV {id_dtype.itemsize}"))
    )
    counts = _count_ids(docs, vocab_size, id_dtype)
    frequencies = rans.scale_counts(counts)

    n_ids = int(counts.sum())
    n_shards = max(
        math.ceil(n_ids / ids_per_shard),
        min(get_shuffle_partitions(spark), n_ids // rans.BLOCK_IDS),
        1,
    )
    _encode_frames(docs, frequencies, id_dtype, n_shards, frame_ids).write.options(
        **FILE_OPTIONS
    ).parquet(f"{path}/frames")
    manifest = {
        "format": FORMAT,
        "n_documents": docs.count(),
        "n_tokens": n_ids,
        "frequencies": frequencies.tolist(),
    }
    storage.write_json_record(spark, f"{path}/manifest.json", manifest)


def read_archive(
    spark: SparkSession, path: str, *, binary: bool = False, span: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus) and ``ids``, verifying all checksums.

    The ids are returned as an array or, with ``binary``, as one binary value of little-endian unsigned 32-bit integers.
    ``span`` selects the complete documents that start within a range of token offsets, and only their frames are
    decoded. Adjacent spans therefore partition the corpus, which lets training resume where it stopped.
    """
    manifest = storage.read_json_record(spark, f"{path}/manifest.json")
    if manifest.get("format") != FORMAT:
        raise ValueError(f"{path} is not a token archive of format {FORMAT}")
    frequencies = np.array(manifest["frequencies"])

    def decode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = rans.RansCodec(frequencies)
        for frame in (
            frame for batch in record_batches for frame in batch.to_struct_array()
        ):
            ids = codec.decode(frame["blocks"].as_py())
            offsets = batches.lengths_to_offsets(frame["lengths"].values.to_numpy())
            if len(ids) != offsets[-1]:
                raise ValueError(
                    f"the frame at {frame['start']} is damaged: it has {len(ids)} of {offsets[-1]} ids"
                )
            starts = frame["start"].as_py() + offsets[:-1]
            ids_by_doc = (
                batches.as_binaries(ids, offsets)
                if binary
                else batches.as_lists(ids.astype(np.int32), offsets)
            )
            yield pa.record_batch(
                {"doc_id": frame["doc_ids"].values, "start": starts, "ids": ids_by_doc}
            )

    frames = spark.read.schema(FRAMES_SCHEMA).parquet(f"{path}/frames")
    schema = f"doc_id long, start long, ids {'binary' if binary else 'array<int>'}"
    if span is None:
        return frames.mapInArrow(decode_partition, schema)
    start = col("start")
    (prev_frame_start,) = frames.where(start < span.start).agg(F.max(start)).first()
    selected_frames = frames.where(start.between(prev_frame_start or 0, span.stop - 1))
    return selected_frames.mapInArrow(decode_partition, schema).where(
        start.between(span.start, span.stop - 1)
    )
