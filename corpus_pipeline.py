"""Corpus pipeline from raw documents to token ids: quality filtering, exact and near dedup, source mixing, encoding.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage's output is checkpointed under OUTPUT. An interrupted run resumes after the last completed stage.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns, including
any extra ones. Every stage accepts an empty table, and text is never truncated.
Stages keyed on document id drop rows with a null id and deduplicate rows that share an id.
"""

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from emberline.llm import bpe
from emberline.llm.corpus import (
    dropping_shuffle_files,
    deduplicate_by_id,
    checkpoint_stage,
    text_or_empty,
)
from emberline.llm.exact_dedup import find_exact_duplicates
from emberline.llm.jobs import BYTE_TOKENIZER, is_held_out, load_tokenizer_json
from emberline.llm.mixing import mix_documents
from emberline.llm.near_dedup import find_near_duplicates
from emberline.llm.quality import fit_quality_model
from emberline.sources import storage
from emberline.sources.tables import (
    read_table,
    read_tables,
    repartition_small_input,
    table_path,
)


def _drop_duplicate_docs(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    duplicate_ids = dedup_results.filter("NOT kept").select("doc_id")
    return docs.join(duplicate_ids.hint("merge"), "doc_id", "left_anti").select(
        docs["*"]
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scored at least 0.7 by a classifier trained on the ``documents`` and ``labels`` in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If the labels don't
    include both good and bad documents, the classifier can't separate them and all rows are kept.
    """
    corpus, labels = read_tables(spark, sf_dir, "documents", "labels")
    model = fit_quality_model(
        repartition_small_input(corpus), labels.filter(~is_held_out())
    )
    if model.is_constant:
        return docs
    return (
        model.score(docs.select(struct("*").alias("row"), "text"))
        .filter("predicted = 1")
        .select("row.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match up to whitespace, keeping the longest (first on ties). Null matches blank text."""
    docs = deduplicate_by_id(docs)
    return _drop_duplicate_docs(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per cluster (0.8 similarity on five-word shingles). Null and blank texts are kept."""
    docs = deduplicate_by_id(docs)
    return _drop_duplicate_docs(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources at the same word count by downsampling large sources and upsampling small ones.

    A null source is treated as a separate source. Documents with no words are never sampled.
    """
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``. Duplicates are kept; null text has no tokens."""
    codec = bpe.BytePairCodec(load_tokenizer_json(spark, BYTE_TOKENIZER))
    encoded = docs.select(
        "doc_id", "source", bpe.encode(text_or_empty(), codec).alias("token_ids")
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared directory."""
    docs = repartition_small_input(read_table(spark, sf_dir, "documents"))
    for _, stage_fn in STAGES:
        docs = checkpoint_stage(stage_fn(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out_dir: str) -> str:
    """Like :func:`run`, but checkpoints persist across applications. Return the last stage's output path.

    ``<out_dir>/<stage>/finished.json`` records a stage's output path and its input and output row counts. A completed
    stage is skipped if its input files are unchanged. Each attempt writes to a new directory, so nothing is
    overwritten and partial output is never read.
    """
    paths = [table_path(sf_dir, name) for name in ("documents", "labels")]
    storage.require_paths(spark, "input table", *paths)
    for name, stage_fn in STAGES:
        marker = f"{out_dir}/{name}/finished.json"
        fingerprint = storage.fingerprint(spark, *paths)
        record = (
            storage.read_json_record(spark, marker)
            if storage.exists(spark, marker)
            else {}
        )
        if record.get("inputs") != fingerprint or not storage.exists(
            spark, record["path"]
        ):
            docs = spark.read.parquet(paths[0])
            path = f"{out_dir}/{name}/rows-{uuid.uuid4().hex}"
            with dropping_shuffle_files(spark):
                stage_fn(spark, repartition_small_input(docs), sf_dir).write.parquet(
                    path
                )
            counts = {
                "rows_in": docs.count(),
                "rows_out": spark.read.parquet(path).count(),
            }
            storage.write_json_record(
                spark, marker, record := {"inputs": fingerprint, "path": path, **counts}
            )
        paths = [record["path"]]
    return paths[0]


if __name__ == "__main__":
    source, target = sys.argv[1:]
    print(run_with_checkpoints(SparkSession.builder.getOrCreate(), source, target))
