"""Exact deduplication using content-defined chunking. Runs entirely in the JVM.

Chunk boundaries depend on content, so a shared passage produces the same chunks regardless of its position. Each
chunk is identified by its hash, and a text's fingerprint (the ``recipe`` column) is its list of chunk hashes. Each
distinct chunk is shuffled once to check for hash collisions. Later aggregations and joins shuffle fingerprints,
never full texts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    length,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    replace,
    row_number,
    sha2,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from emberline.functions.columns import let
from emberline.llm.corpus import deduplicate_by_id, checkpoint_stage, text_or_empty
from emberline.operators.keys import lookup_join

WHITE_SPACE = "\t\n\x0b\f\r "
# A piece ends at the next sentence terminator, or after 4,096 characters if there is none.
PIECE_PATTERN = r"(?s)[^.!?。]{0,4095}."


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from a text column."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def content_defined_chunks(text: Column, pieces_per_chunk: int = 16) -> Column:
    """Split text losslessly into chunks after each piece whose hash is divisible by ``pieces_per_chunk``."""

    def build_chunks(pieces: Column) -> Column:
        def boundary_or_null(piece: Column, index: Column) -> Column:
            return when(
                (xxhash64(piece) % pieces_per_chunk == 0) | (index + 1 == size(pieces)),
                index + 1,
            )

        def split_at(boundaries: Column) -> Column:
            def build_chunk(end: Column, index: Column) -> Column:
                start = coalesce(get(boundaries, index - 1), lit(0))
                return concat_ws("", F.slice(pieces, start + 1, end - start))

            return transform(boundaries, build_chunk)

        return let(array_compact(transform(pieces, boundary_or_null)), split_at)

    return let(regexp_extract_all(text, lit(PIECE_PATTERN), 0), build_chunks)


def _chunk_hash(chunk: Column, bits: int) -> Column:
    return shiftright(xxhash64(chunk), 64 - bits)


def _resolve_hash_collisions(
    fingerprints: DataFrame, chunked: DataFrame, name_bits: int
) -> DataFrame:
    """Disambiguate fingerprints so that they match only when their chunks are byte-identical.

    Distinct chunks with the same hash get variant numbers, which are added to the fingerprints that use them. With
    64-bit hashes, collisions are expected only at billions of chunks.
    """
    occurrences = chunked.select(
        "doc_id", posexplode_outer("chunks").alias("place", "chunk")
    )
    occurrences = occurrences.withColumn("name", _chunk_hash(col("chunk"), name_bits))
    hash_counts = occurrences.select("name", "chunk").distinct().groupBy("name").count()
    colliding_hashes = checkpoint_stage(hash_counts.filter("count > 1").select("name"))
    if colliding_hashes.isEmpty():
        return fingerprints
    collisions = checkpoint_stage(
        occurrences.join(colliding_hashes, "name", "left_semi")
    )
    variant_number = row_number().over(Window.partitionBy("name").orderBy("chunk"))
    chunk_variants = (
        collisions.select("name", "chunk")
        .distinct()
        .select("chunk", variant_number.alias("variant"))
    )
    doc_variants = (
        lookup_join(collisions, chunk_variants, ["chunk"], "doc_id")
        .groupBy("doc_id")
        .agg(array_sort(collect_list(struct("place", "variant"))).alias("variants"))
    )
    return fingerprints.join(doc_variants, "doc_id", "left").withColumn(
        "recipe", struct("recipe", "variants")
    )


def find_exact_duplicates(
    docs: DataFrame,
    ignore_white_space: bool = True,
    pieces_per_chunk: int = 16,
    name_bits: int = 64,
) -> DataFrame:
    """Group documents with identical text and mark the longest as kept, breaking ties by smallest id.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest
    of the text after any whitespace removal. ``pieces_per_chunk`` and ``name_bits`` (the chunk hash width) affect
    only performance, never the result.

    Null text is treated as empty, and all empty texts form one group. Texts are compared without truncation.
    Other columns are ignored, empty input returns no rows, and null or duplicate ids are handled by
    :func:`emberline.llm.corpus.deduplicate_by_id`.
    """
    texts = deduplicate_by_id(docs).select("doc_id", text_or_empty().alias("text"))
    normalized = remove_white_space(col("text")) if ignore_white_space else col("text")
    chunked = texts.select(
        "doc_id", length("text").alias("n_chars"), normalized.alias("compared")
    ).withColumn("chunks", content_defined_chunks(col("compared"), pieces_per_chunk))
    fingerprints = chunked.select(
        "doc_id",
        "n_chars",
        sha2("compared", 256).alias("text_sha256"),
        transform("chunks", lambda chunk: _chunk_hash(chunk, name_bits)).alias(
            "recipe"
        ),
    )
    fingerprints = _resolve_hash_collisions(
        checkpoint_stage(fingerprints), chunked, name_bits
    )
    groups = fingerprints.groupBy("recipe").agg(
        min_by("doc_id", struct(-col("n_chars"), "doc_id")).alias("keep_id"),
        count("*").alias("group_size"),
    )
    return lookup_join(fingerprints, groups, ["recipe"], "doc_id").select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "text_sha256",
    )
