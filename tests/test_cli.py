"""End-to-end CLI tests: each command reads the previous one's output. Requests, reports and replies are synthetic."""

import json
import sys

import pytest

from emberline.cli import main
from emberline.models.language import Reply
from emberline.schema import POLICY_DATE_FIELDS, POLICY_NUMBER_FIELDS
from emberline.sources.files import write_csv
from emberline.sources.tables import read_table
from tests.support import (
    read_csv_rows,
    read_json_file,
    read_json_lines,
    read_parquet_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def load_echo_model():
    return lambda prompts: [Reply(prompt, "stop", len(prompt)) for prompt in prompts]


def test_pipeline_from_raw_csv_to_risk_classes(run, spark, tiny_dir, tmp_path):
    raw_df = read_table(spark, tiny_dir, "risk_export")
    write_csv(raw_df, f"{tmp_path}/raw")
    run("ingest-export --input @raw --output @data")
    run(
        f"clean-export --input @data/risk_export.parquet --headers {tiny_dir}/risk_headers.parquet --output @clean"
    )
    run(
        "train-risk --input @clean/model_ready_ascii --kind boosted --trials 2 --min-gain 0.2 --output @runs"
    )
    (run_dir,) = (tmp_path / "runs").iterdir()
    layout = read_json_file(run_dir / "model/preparation.json")["layout"]
    assert (
        "col_16" in layout["dates"]
        and "col_8" in layout["categories"]
        and "col" not in layout["categories"]
    )
    assert len(read_csv_rows(run_dir / "auc")) == 30
    run(
        f"score-risk --input @clean/cleaned_ascii --model {run_dir}/model --output @scored"
    )
    assert len(read_parquet_rows(tmp_path / "scored/predictions")) == raw_df.count()


def test_pipeline_from_policy_csv_to_training_text(run, spark, tiny_dir, tmp_path):
    columns = [
        "Customer_ID",
        *POLICY_DATE_FIELDS,
        *POLICY_NUMBER_FIELDS,
        "Churn_Status",
    ]
    write_csv(
        read_table(spark, tiny_dir, "policies").select(columns), f"{tmp_path}/policies"
    )
    run("train-churn --input @policies --test-share 0.25 --output @churn")
    run(
        "score-churn --input @policies --model @churn/model --reasons 2 --output @scored"
    )
    customer_id = next(
        int(row["customer_id"])
        for row in read_csv_rows(tmp_path / "scored/scored_csv")
        if row["customer_id"]
    )
    reports = [
        {"input": {"Customer_ID": key}, "short_summary": "کم\u200cخطر"}
        for key in (-1, customer_id)
    ]
    (tmp_path / "reports.json").write_text(json.dumps(reports))
    options = "--key Customer_ID --strict --system-prompt Advise."
    run(
        f"build-sft --reports @reports.json --scores @scored/scored_csv {options} --output @sft"
    )
    (chat,) = read_json_lines(tmp_path / "sft/chats")
    assert chat["messages"][0] == {"role": "system", "content": "Advise."}
    assert len(json.loads(chat["messages"][1]["content"])["churn"]["top_reasons"]) == 2
    run("render-chats --input @sft/chats --output @text")
    (rendered,) = read_parquet_rows(tmp_path / "text/texts")
    assert rendered["chat_text"][rendered["span_starts"][0] :].startswith(
        f'{{"summary":"{reports[1]["short_summary"]}"'
    )
