"""Tests for fine-tuning datasets, input blocks, training text and replies. All chats and replies are synthetic."""

import json
import math
import re
from datetime import datetime

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers
from emberline.models.language import IGNORED_LABEL, tokenize_with_loss_masks
from emberline.plans import replies
from emberline.schema import CHURN_FEATURES, POLICY_DATE_FIELDS, POLICY_NUMBER_FIELDS
from emberline.sources.tables import read_table
from tests.brute_force import (
    WHITESPACE_CHARS,
    as_number,
    as_object,
    as_text,
    parse_json_object,
    level,
    moment,
    segment,
)
from tests.support import collect_by_key, read_parquet_rows, table


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def read_reports(data_dir):
    lines = sorted(table(data_dir, "report_lines"), key=lambda row: row["line_id"])
    parsed = {
        row["line_id"]: parse_json_object(
            (row["line"] or "").removeprefix("\ufeff").strip(WHITESPACE_CHARS)
        )
        for row in lines
    }
    return {key: report for key, report in parsed.items() if report is not None}


def assert_example_matches_sources(row, report, score):
    inputs = as_object(report.get("input")) or {}
    inputs |= {
        "years_with_company": first_non_null(
            inputs.get("years_with_company"), inputs.get("Years_With_Company")
        )
    }
    p_churn = (
        score["p_churn"]
        if math.isfinite(first_non_null(score["p_churn"], math.nan))
        else 0.0
    )
    reasons = score["top_reasons"].split(",") if score["top_reasons"] else []
    churn = {"p_churn": p_churn, "segment": segment(p_churn), "top_reasons": reasons}
    summary, action, rationale = (
        as_text(report.get(key)) or ""
        for key in ("short_summary", "recommended_premium_action", "decision_rationale")
    )
    conditions = report.get("recommended_conditions")
    actions = (
        list(map(as_text, conditions))
        if conditions and isinstance(conditions, list)
        else [action] * bool(action)
    )

    user_payload = json.loads(row["user_json"])
    assert user_payload.pop("constraints")["max_discount_pct"] == 10
    assert user_payload == {
        "customer_profile": {
            name: as_number(inputs.get(name)) for name in CHURN_FEATURES
        },
        "underwriting": {
            "risk_score": as_number(report.get("risk_score")),
            "risk_level": as_text(report.get("risk_level")),
            "coverage": as_text(inputs.get("coverage")),
        },
        "churn": churn,
    }
    assert json.loads(row["assistant_json"]) == {
        "summary": summary,
        "retention_plan": [
            {"step": step, "action": text} for step, text in enumerate(actions, 1)
        ],
        "underwriting_notes": [rationale] * bool(rationale),
        "cx_message_short": summary,
    }
    assert row == row | churn | {
        "score_row_no": score["row_no"],
        "plan_actions": actions,
        "summary": summary,
    }


def build_expected_block(risk, churn):
    date_strings = (as_text(churn.get(name)) or "" for name in POLICY_DATE_FIELDS)
    first, renewal, expiry = (
        moment(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        for text in date_strings
    )
    days = [
        date and ((expiry or datetime(2026, 4, 1)) - date).days
        for date in (first, renewal, expiry)
    ]
    profile = [as_number(churn.get(name)) for name in POLICY_NUMBER_FIELDS] + days
    reasons, score = churn.get("churn_top_reasons"), as_number(
        risk.get("risk_class_score")
    )
    if isinstance(reasons, str) and reasons.strip(WHITESPACE_CHARS):
        reasons = [reason.strip(WHITESPACE_CHARS) for reason in reasons.split(",")]
    return {
        "customer_profile": dict(zip(CHURN_FEATURES, profile, strict=True)),
        "underwriting": {
            "risk_score": score,
            "risk_level": level(score),
            "coverage": as_text(risk.get("col_44")),
        },
        "churn": {
            "p_churn": as_number(churn.get("p_churn")) or 0.0,
            "segment": as_text(churn.get("churn_segment", "")),
            "top_reasons": (
                list(map(as_text, reasons)) if isinstance(reasons, list) else []
            ),
        },
    }


def has_complete_messages(messages):
    return bool(messages) and all(
        message and None not in message.values() for message in messages
    )


def render_expected_chat(messages):
    """Return the rendered text and the assistant span starts and lengths, or None if the chat is invalid."""
    if not has_complete_messages(messages):
        return None
    system_prefix = (
        messages.pop(0)["content"] + "\n\n" if messages[0]["role"] == "system" else ""
    )
    text, starts, lengths = "", [], []
    for index, message in enumerate(messages):
        if message["role"] != ["user", "assistant"][index % 2]:
            return None
        text += f"<start_of_turn>{['user', 'model'][index % 2]}\n" + system_prefix * (
            index == 0
        )
        body = message["content"].strip(WHITESPACE_CHARS) + "<end_of_turn>\n"
        if index % 2:
            starts = [*starts, len(text)]
            lengths = [*lengths, len(body)]
        text += body
    return (text, starts, lengths) if messages else None


def test_tokenization_ignores_tokenizer_truncation_setting(spark):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "ask": 1, "tell": 2}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    schema = "example_id bigint, chat_text string, span_starts array<int>, span_lengths array<int>"
    chats_df = spark.createDataFrame([(1, "ask tell ask", [4], [4])], schema)
    row = tokenize_with_loss_masks(chats_df, tokenizer.to_str(), max_tokens=2).first()
    assert (row.input_ids, row.labels, row.fits_limit) == (
        [1, 2, 1],
        [IGNORED_LABEL, 2, IGNORED_LABEL],
        False,
    )


def test_labels_are_computed_natively_for_tokens_fully_inside_a_span(spark, capsys):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "ask": 1, "tell": 2}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    schema = "example_id bigint, chat_text string, span_starts array<int>, span_lengths array<int>"
    # Synthetic chat data.
    rows = [
        (1, "ask tell ask tell", [2, 13], [8, 4]),
        (2, "tell", [], []),
        (3, "", [], []),
    ]
    tokenized_df = tokenize_with_loss_masks(
        spark.createDataFrame(rows, schema), tokenizer.to_str()
    )
    tokenized_df.explain()
    (arrow_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    )
    assert "labels" not in arrow_node
    assert [row.labels for row in tokenized_df.collect()] == [
        [IGNORED_LABEL, 2, IGNORED_LABEL, 2],
        [IGNORED_LABEL],
        [],
    ]


def test_replies_are_routed_by_validation_status(spark, odd_dir, out):
    results = collect_by_key(
        replies.reply_validate_outer(spark, odd_dir, out), "reply_id"
    )
    valid = {
        row["reply_id"]: json.loads(row["advice"])
        for row in read_parquet_rows(f"{out}/valid")
    }
    assert valid == {
        key: json.loads(row["json_text"])
        for key, row in results.items()
        if row["status"] == "ok"
    }
    rejected = {
        row["reply_id"]: row["reply"]
        for row in table(odd_dir, "advisor_replies")
        if row["reply_id"] not in valid
    }
    assert {
        row["reply_id"]: row["reply"] for row in read_parquet_rows(f"{out}/set_aside")
    } == rejected
