"""Batch tokenization and language model inference on DataFrames, loading the tokenizer or model once per task."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    min_by,
    octet_length,
    when,
    zip_with,
)

from emberline.sources import storage

MAX_TOKENS = 8192
# The label that training frameworks exclude from the loss.
IGNORED_LABEL = -100

MAX_TOKENIZER_BYTES = 128 * 2**20
_TEXTS_PER_CALL = 256
_OFFSETS = pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()}))


class Reply(NamedTuple):
    """A language model's response to one prompt."""

    text: str
    finish_reason: str
    token_count: int


ReplyGenerator = Callable[[Sequence[str]], Sequence[Reply]]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a ``tokenizer.json`` file, validating that it is small enough to broadcast."""
    storage.require_paths(spark, "tokenizer", path)
    if storage.size_in_bytes(spark, path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer definition")
    return storage.read_bytes(spark, path).decode()


def load_stored_tokenizer(tokenizer_files: DataFrame, name: str) -> str:
    """Return the ``content`` of the first tokenizer saved as ``name``, with the size check of :func:`read_tokenizer`."""
    valid_content = when(octet_length("content") <= MAX_TOKENIZER_BYTES, col("content"))
    content = (
        tokenizer_files.filter(col("name") == name)
        .agg(min_by(valid_content, "tokenizer_id"))
        .first()[0]
    )
    if content is None:
        raise ValueError(
            f"there is no saved tokenizer {name!r} of at most {MAX_TOKENIZER_BYTES} bytes"
        )
    return content


def tokenize_with_loss_masks(
    texts: DataFrame, tokenizer_json: str, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Tokenize each ``chat_text`` in full and mask the labels of tokens outside its training spans.

    Nothing is truncated: ``fits_limit`` indicates whether a text has at most ``max_tokens`` tokens, including special
    tokens added by the tokenizer's template, such as BOS.
    """
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in _split_batches(batches, _TEXTS_PER_CALL):
            encodings = tokenizer.encode_batch(batch["chat_text"].to_pylist())
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
            offsets = pa.array([encoding.offsets for encoding in encodings], _OFFSETS)
            yield batch.drop_columns("chat_text").append_column(
                "input_ids", ids
            ).append_column("offsets", offsets)

    chats = texts.select("example_id", "chat_text", "span_starts", "span_lengths")
    passthrough_schema = chats.drop("chat_text").schema.toDDL()
    tokenized = chats.mapInArrow(
        tokenize,
        f"{passthrough_schema}, input_ids array<int>, offsets array<struct<first: int, end: int>>",
    )
    return tokenized.withColumn("labels", _masked_labels()).selectExpr(
        "example_id",
        "size(input_ids) AS n_tokens",
        f"size(array_remove(labels, {IGNORED_LABEL})) AS n_trained_tokens",
        f"size(input_ids) <= {max_tokens} AS fits_limit",
        "input_ids",
        "labels",
    )


def generate_replies(
    prompts: DataFrame,
    load_generator: Callable[[], ReplyGenerator],
    prompts_per_call: int = 64,
) -> DataFrame:
    """Generate a reply to each case's ``prompt``, recording finish reason, token count, duration and UTC finish time.

    ``load_generator`` is called once per non-empty partition and returns a function that generates replies for a
    batch of prompts. Each call's duration is divided evenly among its replies.
    """

    def generate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        generator = None
        for batch in _split_batches(batches, prompts_per_call):
            generator = generator or load_generator()
            start_time = time.perf_counter()
            texts, finish_reasons, token_counts = zip(
                *generator(batch["prompt"].to_pylist()), strict=True
            )
            seconds_per_reply = (time.perf_counter() - start_time) / len(batch)
            yield pa.record_batch(
                {
                    "case_id": batch["case_id"],
                    "reply": pa.array(texts, pa.string()),
                    "finish_reason": pa.array(finish_reasons, pa.string()),
                    "token_count": pa.array(token_counts, pa.int32()),
                    "seconds": [seconds_per_reply] * len(batch),
                    "finished_at": [datetime.now(UTC).replace(tzinfo=None)]
                    * len(batch),
                }
            )

    schema = (
        "case_id bigint, reply string, finish_reason string, token_count int, seconds double, "
        "finished_at timestamp_ntz"
    )
    return prompts.select("case_id", "prompt").mapInArrow(generate, schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            yield batch.slice(start, batch_size)


def _masked_labels() -> Column:
    """Build the labels column: the token ID for tokens fully inside a span, and ``IGNORED_LABEL`` otherwise."""
    spans = arrays_zip("span_starts", "span_lengths")

    def label_token(token_id: Column, offset: Column) -> Column:
        def contains_token(span: Column) -> Column:
            start = span["span_starts"]
            return (start <= offset["first"]) & (
                offset["end"] <= start + span["span_lengths"]
            )

        is_from_template = offset["end"] == 0
        return when(
            ~is_from_template & exists(spans, contains_token), token_id
        ).otherwise(IGNORED_LABEL)

    return zip_with("input_ids", "offsets", label_token)
