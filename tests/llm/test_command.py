"""Tests for the command-line interface of the corpus jobs."""

from emberline.llm.__main__ import main
from emberline.llm.token_archive import read_archive
from emberline.sources.tables import read_table


def test_job_writes_result_and_artifacts_to_output_dir(spark, tiny_dir, out):
    main(["token-archive", "--input", tiny_dir, "--output", out])
    token_counts = (
        spark.read.parquet(f"{out}/result").select("doc_id", "n_tokens").collect()
    )
    assert len(token_counts) == read_table(spark, tiny_dir, "documents").count()
    assert dict(token_counts) == {
        row.doc_id: len(row.ids)
        for row in read_archive(spark, f"{out}/archive").collect()
    }
