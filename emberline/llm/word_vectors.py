"""Learn word vectors by random indexing (Kanerva et al., 2000) and pool them per document.

Every word has a fixed, sparse *index vector* with entries of +1 and -1. Its *context vector* is the sum, over all its
occurrences, of the index vectors of itself and its two neighbours, each rotated by its distance. Partial sums can be
merged across tasks, so the vectors are learned from a corpus of any size in one pass.

A word is looked up twice: by its spelling, and by its shape (case, digits, punctuation, length), which still gives
a signal for rare or out-of-vocabulary words. Every spelling and shape has its own vector, keyed by a 64-bit hash.

The vectors are stored in a Spark table, sharded by hash range. The most frequent are shipped with the tasks, and each
slice of texts requests the rest from the shards. Words are packed many to a row, and the texts are not shuffled.
"""

import string
import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.execution import get_shuffle_partitions
from emberline.llm import batches
from emberline.llm.corpus import checkpoint_stage, text_or_empty
from emberline.llm.lookups import BLOCKS_PER_TASK

DIMENSIONS = 32
INDEX_SIGNS = (1, 1, -1, -1)
N_POOLS = 3
N_FEATURES = N_POOLS * 2 * DIMENSIONS + 1
# A key's sums are its context vector followed by its occurrence count.
N_SUMS = DIMENSIONS + 1
# Number of keys a task holds in memory during training and pooling. Does not affect the vectors.
KEYS_PER_TASK = 2**19
# Flush at this many occurrences so that a task's 32-bit sums cannot overflow.
OCCURRENCES_PER_FLUSH = 2**28
PACK_HEADER = "<BQ"


def _byte_class_masks() -> np.ndarray:
    """Return the character class bitmask of each byte value: lower case, upper case, digit, other ASCII, non-ASCII."""
    masks = np.repeat(np.array([8, 16], np.uint8), 128)
    for bit, chars in enumerate(
        [string.ascii_lowercase, string.ascii_uppercase, string.digits]
    ):
        masks[list(chars.encode())] = 1 << bit
    return masks


def _keys(split: batches.Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash keys, and the indices of each distinct word's spelling key and shape key."""
    data, offsets = batches.raw_bytes(split.vocabulary)
    masks = _byte_class_masks()[data]
    first = offsets[:-1]
    last = offsets[1:] - 1
    suffix_class = np.where(masks[last] == 8, data[last], masks[last])
    length_bucket = np.log2(np.diff(offsets)).astype(np.uint8)
    shape_features = (
        masks[first],
        np.bitwise_or.reduceat(masks, first),
        masks[np.maximum(last - 1, first)],
        suffix_class,
    )
    shapes = sum(
        feature.astype(np.uint64) << 8 * i
        for i, feature in enumerate([*shape_features, length_bucket])
    )
    keys, key_indices = np.unique(
        np.concatenate([split.vocabulary_hashes(), batches.mix64(shapes)]),
        return_inverse=True,
    )
    return keys, key_indices.reshape(2, -1).T


def _index_dimensions(keys: np.ndarray) -> np.ndarray:
    """Return the dimension that holds each of ``INDEX_SIGNS`` in each key's index vector."""
    hashes = batches.mix64(keys + np.arange(len(INDEX_SIGNS), dtype=np.uint64)[:, None])
    return (hashes % DIMENSIONS).astype(np.int32)


def _pack_ints(values: np.ndarray) -> bytes:
    """Losslessly compress mostly small integers using zigzag encoding, byte shuffling and zstd."""
    values = values.astype(np.int64).ravel()
    zigzag = (values << 1) ^ (values >> 63)
    downcast = zigzag.astype(np.min_scalar_type(zigzag.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.tobytes()
    return struct.pack(PACK_HEADER, downcast.itemsize, len(downcast)) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _unpack_ints(packed: bytes) -> np.ndarray:
    width, count = struct.unpack_from(PACK_HEADER, packed)
    byte_planes = np.frombuffer(
        pa.decompress(packed[struct.calcsize(PACK_HEADER) :], width * count, "zstd"),
        np.uint8,
    )
    zigzag = (
        byte_planes.reshape(width, count).T.ravel().view(f"u{width}").astype(np.int64)
    )
    return (zigzag >> 1) ^ -(zigzag & 1)


def _shard_slices(keys: np.ndarray, n_shards: int) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted ``keys``, yielding each shard id with its slice of the keys."""
    shard_ids = (keys >> 32) * n_shards >> 32
    for start, end in pairwise([*batches.run_starts(shard_ids), len(keys)]):
        yield int(shard_ids[start]), slice(start, end)


def _concat_keys(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64)


def _lookup_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` key in sorted ``keys``, or ``len(keys)`` if it is missing."""
    indices = keys.searchsorted(wanted)
    return np.where(keys.searchsorted(wanted, "right") > indices, indices, len(keys))


def _unit_vectors(packed_sums: bytes) -> np.ndarray:
    vectors = _unpack_ints(packed_sums).reshape(-1, N_SUMS)[:, :DIMENSIONS]
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def _slice_sums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and partial sums of a slice of texts. The sums are integers, so merge order doesn't matter."""
    split = batches.Words.of(texts)
    keys, word_key_indices = _keys(split)
    sums = np.zeros((len(keys), N_SUMS), np.int32)
    index_dims = _index_dimensions(keys)

    def add_index_vectors(
        targets: np.ndarray, neighbours: np.ndarray, distance: int, counts: np.ndarray
    ) -> None:
        for sign, dims in zip(
            INDEX_SIGNS, (index_dims + distance) % DIMENSIONS, strict=True
        ):
            np.add.at(
                sums.ravel(),
                targets * N_SUMS + dims[neighbours],
                sign * counts.astype(np.int32),
            )

    bigram_ends = batches.concat_ranges(
        split.offsets[:-1] + 1, np.maximum(np.diff(split.offsets) - 1, 0)
    )
    for key_indices in (lookup[split.codes] for lookup in word_key_indices.T):
        sums[:, -1] += np.bincount(key_indices, minlength=len(keys))
        bigrams, counts = np.unique(
            key_indices[bigram_ends - 1] * len(keys) + key_indices[bigram_ends],
            return_counts=True,
        )
        left, right = np.divmod(bigrams, len(keys))
        add_index_vectors(left, right, 1, counts)
        add_index_vectors(right, left, -1, counts)
    add_index_vectors(np.arange(len(keys)), np.arange(len(keys)), 0, sums[:, -1])
    return keys, sums


def _task_sums(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Aggregate sums by key across a task's slices, flushing when the buffer is full or the sums could overflow."""
    buffered_keys = np.empty(0, np.uint64)
    totals = np.empty((0, N_SUMS), np.int32)
    n_occurrences = 0
    for keys, sums in (
        _slice_sums(texts) for batch in rows for texts in batches.iter_slices(batch[0])
    ):
        if (
            len(buffered_keys) + len(keys) > len(totals)
            or n_occurrences + sums[:, -1].sum() > OCCURRENCES_PER_FLUSH
        ):
            yield buffered_keys, totals
            buffered_keys = buffered_keys[:0]
            totals = np.zeros((max(len(keys), KEYS_PER_TASK), N_SUMS), np.int32)
            n_occurrences = 0
        indices = (
            pc.index_in(keys, pa.array(buffered_keys)).fill_null(-1).to_numpy().copy()
        )
        new_positions = np.flatnonzero(indices < 0)
        indices[new_positions] = len(buffered_keys) + np.arange(len(new_positions))
        buffered_keys = np.concatenate([buffered_keys, keys[new_positions]])
        totals[indices] += sums
        n_occurrences += sums[:, -1].sum()
    yield buffered_keys, totals


@dataclass(frozen=True)
class WordVectors:
    """A ``table`` of ``shard``, ``is_frequent``, sorted ``keys`` and their packed ``sums``, with two rows per shard."""

    table: DataFrame
    n_shards: int


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Compute the context vector of every spelling and shape from the full text of all documents."""
    n_shards = BLOCKS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    n_frequent = KEYS_PER_TASK // n_shards

    def emit_partial_sums(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sums in _task_sums(rows):
            order = keys.argsort()
            shards = (
                (shard, order[key_slice])
                for shard, key_slice in _shard_slices(keys[order], n_shards)
            )
            partials = [
                {
                    "shard": shard,
                    "keys": keys[indices].tobytes(),
                    "sums": _pack_ints(sums[indices]),
                }
                for shard, indices in shards
            ]
            # Release these sums so they don't stay in memory while the next buffer fills.
            del sums
            if partials:
                yield pa.RecordBatch.from_pylist(partials)

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        keys = np.unique(_concat_keys(partials))
        totals = np.zeros((len(keys), N_SUMS), np.int64)
        for packed_keys, packed_sums in zip(
            partials["keys"].to_pylist(), partials["sums"].to_pylist(), strict=True
        ):
            totals[
                keys.searchsorted(np.frombuffer(packed_keys, np.uint64))
            ] += _unpack_ints(packed_sums).reshape(-1, N_SUMS)
        frequency_groups = [
            np.sort(group)
            for group in np.split(
                np.argsort(-totals[:, -1], kind="stable"), [n_frequent]
            )
        ]
        return pa.table(
            {
                "shard": pa.repeat(partials["shard"][0], 2),
                "is_frequent": [True, False],
                "keys": [keys[group].tobytes() for group in frequency_groups],
                "sums": [_pack_ints(totals[group]) for group in frequency_groups],
            }
        )

    partials_df = docs.select(text_or_empty()).mapInArrow(
        emit_partial_sums, "shard long, keys binary, sums binary"
    )
    vectors_df = partials_df.groupBy("shard").applyInArrow(
        merge_partial_sums, "shard long, is_frequent boolean, keys binary, sums binary"
    )
    return WordVectors(checkpoint_stage(vectors_df), n_shards)


def _broadcast_frequent_vectors(
    vectors: WordVectors,
) -> Callable[[], tuple[np.ndarray, np.ndarray]]:
    """Return a loader, cached per worker, for the frequent keys and their vectors plus a trailing zero vector."""
    shards = vectors.table.where("is_frequent").toArrow().sort_by("shard")

    def unpack_vectors() -> tuple[np.ndarray, np.ndarray]:
        keys, offset = _concat_keys(shards), 0
        frequent_vectors = np.zeros((len(keys) + 1, DIMENSIONS), np.float32)
        for shard_vectors in (_unit_vectors(sums.as_py()) for sums in shards["sums"]):
            frequent_vectors[offset : offset + len(shard_vectors)] = shard_vectors
            offset += len(shard_vectors)
        return keys, frequent_vectors

    return batches.cache_per_worker(unpack_vectors)


def _pool_frequent(
    texts: pa.Array, frequent_keys: np.ndarray, frequent_vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pool the frequent keys. Return the partial features, the rare keys, and the terms pending their lookup."""
    split = batches.Words.of(texts)
    keys, word_key_indices = _keys(split)
    indices = _lookup_indices(frequent_keys, keys)
    is_rare = indices == len(frequent_keys)
    vectors = frequent_vectors[indices]
    features = np.zeros((len(texts), N_FEATURES))
    terms = []
    rare_indices = np.cumsum(is_rare) - 1
    for row, (start, end) in enumerate(pairwise(split.offsets)):
        codes = split.codes[start:end]
        unique_codes, counts = np.unique(codes, return_counts=True)
        repeat_counts = np.bincount(
            unique_codes.searchsorted(codes[1:][codes[1:] == codes[:-1]]),
            minlength=len(unique_codes),
        )
        key_indices = word_key_indices[unique_codes]
        weights = np.stack([counts, np.ones_like(counts), repeat_counts])
        features[row, :-1] = (
            weights
            / max(len(codes), 1)
            @ vectors[key_indices].reshape(-1, 2 * DIMENSIONS)
        ).ravel()
        key_types, words = np.nonzero(is_rare[key_indices].T)
        lengths = np.full(len(words), len(codes))
        terms.append(
            np.vstack(
                [
                    2 * row + key_types,
                    lengths,
                    rare_indices[key_indices[words, key_types]],
                    weights[:, words],
                ]
            )
        )
    features[:, -1] = np.log1p(np.diff(split.offsets)) / 10
    return features, keys[is_rare], np.hstack(terms)


def _pool_rare(n_texts: int, terms: np.ndarray, rare_vectors: np.ndarray) -> np.ndarray:
    """Return the feature contribution of the pending terms from :func:`_pool_frequent`, given the rare key vectors."""
    (group_ids, lengths, rare_indices), weights = np.split(
        terms.reshape(3 + N_POOLS, -1), [3]
    )
    pools = np.zeros((n_texts, N_POOLS, 2, DIMENSIONS))
    for start, end in pairwise([*batches.run_starts(group_ids), len(group_ids)]):
        row, key_type = divmod(group_ids[start], 2)
        pools[row, :, key_type] = (
            weights[:, start:end]
            / lengths[start]
            @ rare_vectors[rare_indices[start:end]]
        )
    return np.pad(pools.reshape(n_texts, -1), [(0, 0), (0, 1)])


def _lookup_shard_sums(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up the sums that each slice requests from one shard, returning zeros for unseen keys."""
    keys = _concat_keys(shard)
    sums = np.concatenate(
        [*map(_unpack_ints, shard["sums"].to_pylist()), np.zeros(N_SUMS, np.int64)]
    ).reshape(-1, N_SUMS)
    packed_sums = [
        _pack_ints(sums[_lookup_indices(keys, np.frombuffer(query_keys, np.uint64))])
        for query_keys in requests["keys"].to_pylist()
    ]
    return requests.select(["slice", "shard"]).append_column(
        "sums", pa.array(packed_sums, pa.binary())
    )


def _compute_pooled_features(
    texts: DataFrame, vectors: WordVectors, projection: np.ndarray
) -> DataFrame:
    """Return each row's ``digest`` with the projected features of its ``text``."""
    load_frequent = _broadcast_frequent_vectors(vectors)
    n_shards = vectors.n_shards
    binary_fields = dict.fromkeys(["keys", "digests", "begun", "terms"], pa.binary())
    schema = pa.schema({"slice": pa.int64(), "shard": pa.int64(), **binary_fields})

    def emit_partials_and_requests(
        rows: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slice_id = TaskContext.get().partitionId() << 32
        for batch in rows:
            digests = batch["digest"]
            for text_slice in batches.iter_slices(batch["text"]):
                features, rare_keys, terms = _pool_frequent(
                    text_slice, *load_frequent()
                )
                partial_row = {
                    "digests": batches.raw_bytes(digests[: len(text_slice)])[
                        0
                    ].tobytes(),
                    "begun": (features @ projection).astype(np.float32).tobytes(),
                    "terms": _pack_ints(terms),
                }
                requests = (
                    {"shard": shard, "keys": rare_keys[key_slice].tobytes()}
                    for shard, key_slice in _shard_slices(rare_keys, n_shards)
                )
                yield pa.RecordBatch.from_pylist(
                    [{"slice": slice_id, **row} for row in (partial_row, *requests)],
                    schema,
                )
                slice_id, digests = slice_id + 1, digests[len(text_slice) :]

    def add_rare_features(partials: pa.Table, responses: pa.Table) -> pa.Table:
        (row,) = partials.to_pylist()
        partial_features = np.frombuffer(row["begun"], np.float32).reshape(
            -1, projection.shape[1]
        )
        rare_vectors = map(
            _unit_vectors, responses.sort_by("shard")["sums"].to_pylist()
        )
        rare_features = _pool_rare(
            len(partial_features),
            _unpack_ints(row["terms"]),
            np.vstack([np.empty((0, DIMENSIONS), np.float32), *rare_vectors]),
        )
        digests = np.frombuffer(row["digests"], np.uint8).reshape(
            len(partial_features), -1
        )
        columns = {
            "digest": digests,
            "pooled": (partial_features + rare_features @ projection).astype(
                np.float32
            ),
        }
        return pa.table(
            {
                name: [values.tobytes() for values in matrix]
                for name, matrix in columns.items()
            }
        )

    staged_df = checkpoint_stage(
        texts.mapInArrow(emit_partials_and_requests, from_arrow_schema(schema))
    )
    requests = (
        staged_df.where("shard IS NOT NULL")
        .select("slice", "shard", "keys")
        .groupBy("shard")
    )
    shards = vectors.table.where("NOT is_frequent").groupBy("shard")
    responses = (
        requests.cogroup(shards)
        .applyInArrow(_lookup_shard_sums, "slice long, shard long, sums binary")
        .groupBy("slice")
    )
    partials = (
        staged_df.where("shard IS NULL")
        .selectExpr("slice AS number", "digests", "begun", "terms")
        .groupBy("number")
    )
    return checkpoint_stage(
        partials.cogroup(responses).applyInArrow(
            add_rare_features, "digest binary, pooled binary"
        )
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def pool_texts(
    docs: DataFrame, vectors: WordVectors, projection: np.ndarray | None = None
) -> DataFrame:
    """Return each distinct text's ``digest`` and ``pooled``, its features times ``projection`` as float32 bytes.

    A text has ``N_FEATURES`` features: three sums of word vectors divided by its length, and its log length. The sums
    cover all words, distinct words, and words that repeat the previous word. The first captures content; the others
    capture repetition. Word vectors have unit length, or are zero for unseen keys.
    """
    projection = np.eye(N_FEATURES) if projection is None else projection
    pooled_df = _compute_pooled_features(
        docs.select(_text_digest().alias("digest"), text_or_empty().alias("text")),
        vectors,
        projection,
    )
    return checkpoint_stage(
        pooled_df.groupBy("digest").agg(F.min("pooled").alias("pooled"))
    )


def join_on_text_digest(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to ``docs`` on the text's ``digest``, overwriting columns of the same name."""
    join_key = f"digest_{uuid.uuid4().hex}"
    results = results.withColumnRenamed("digest", join_key)
    return (
        docs.withColumn(join_key, _text_digest())
        .drop(*results.drop(join_key).columns)
        .join(results, join_key, "left")
        .drop(join_key)
    )


def pooled_vectors(texts: pa.Array, vectors: WordVectors) -> np.ndarray:
    """Collect the :func:`pool_texts` features into a matrix with one row per text. For small inputs only."""
    docs = vectors.table.sparkSession.createDataFrame(pa.table({"text": texts}))
    features_by_text = dict(
        join_on_text_digest(docs, pool_texts(docs, vectors)).collect()
    )
    return np.array(
        [
            np.frombuffer(features_by_text[text], np.float32)
            for text in texts.to_pylist()
        ]
    )
