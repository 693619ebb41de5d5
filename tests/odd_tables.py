"""Small edge-case test tables. All values, requests, reports, chats and replies are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from emberline.schema import (
    CHURN_FEATURES,
    EXPORT_COLUMNS,
    POLICY_DATE_FIELDS,
    POLICY_DATES,
    POLICY_NUMBER_FIELDS,
    POLICY_NUMBERS,
    RISK_CATEGORIES,
    RISK_DATES,
    RISK_FEATURES,
)

N_FILES = 3
HOT_KEY = 7

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "\u200c",
        "brick",
        " brick\t",
        "Brick",
        "br\u200cick",
        "a \u200e b",
        "\xa0x\u3000y\n",
        "\x1c",
    ),
    *(
        "Null",
        "NULL",
        "n/a",
        " N/A ",
        "n/a yet",
        "-999",
        "-999.0",
        "#N/A  N/A",
        "Missing",
        "007",
    ),
    *(
        "آجر",
        "\U0001f525",
        "\uff5e",
        "it's",
        'a "b", \\c',
        "${user.name}",
        "one\r\ntwo",
        "one\rtwo",
        "\ufeffx",
    ),
]
VALID_NUMBERS = [
    *"0 1 +12 .5 5. 3e0".split(),
    " 7 ",
    *"07 7.0 4.5 11 -3".split(),
    "\xa04 ",
    "2E+3",
    "1e-400",
]
INVALID_NUMBERS = [
    None,
    "",
    "1,200",
    "5d",
    "inf",
    "NaN",
    "0x1F",
    "۱۲",
    "1e999",
    "1 2",
    ".",
    "1\u200c0",
]
VALID_DATES = [
    *(
        "2024-02-29",
        "2024/2/29",
        "2023/1/5",
        "2023-12-31 23:59:59",
        "2023-01-01T05:00:00",
        " 2022-3-01\xa0",
    ),
    *("2024-03-10 02:30:00", "2025-06-30", "1678-01-01"),
]
INVALID_DATES = [
    *(
        None,
        "",
        "2023-02-30",
        "31/12/2022",
        "1402/05/17",
        "2023-1/5",
        "2023-01-01 24:00:00",
        "2262-01-01",
    ),
    *("deed 2021/4/9", "2023-01-01 10:00", "2023-01-01T10:00:00Z", "2023-\u200e01-02"),
]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    1.0,
    1.0,
    -128.0,
    2.5,
    0.1,
    40000.0,
    1e12 + 0.25,
]
JSON_VALUES = [
    None,
    True,
    False,
    0,
    -4,
    2.5,
    1e300,
    10**30,
    "12",
    " 3e0 ",
    "x",
    "",
    [],
    [1],
    {"a": "é"},
]
INVALID_JSON_OBJECTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{",
        "{}}",
        "{} tail",
        "{}{}",
        "{},{}",
        "{'a': 1}",
    ),
    *(
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        '{"a": 1} // note',
        "{}]",
    ),
]


class _EdgeCaseDataGenerator:
    def __init__(self):
        self.random = random.Random(1)

    def pick(self, *pools):
        """Choose a pool uniformly at random, then return a random value from it."""
        return self.random.choice(self.random.choice(pools))

    def key(self):
        return self.pick([HOT_KEY], [None, *range(25)], range(25))

    def moment(self):
        return datetime(2026, 1, 1) + timedelta(
            days=self.random.randrange(0, 90, 15), seconds=self.pick([0, -1])
        )

    def some(self, fields):
        sampled_items = [item for item in fields.items() if self.random.random() < 0.97]
        return dict(self.random.sample(sampled_items, len(sampled_items)))

    def spell(self, value):
        return json.dumps(value, ensure_ascii=self.pick([True, False]))

    def redelivered(self, rows):
        return rows + self.random.sample(rows, 10) + rows[:1] * 40

    def policies(self):
        return [
            {"row_no": 3 * i, "customer_id": self.key()}
            | {
                name: self.pick(VALID_DATES, VALID_DATES, INVALID_DATES)
                for name in POLICY_DATES
            }
            | {
                name: self.pick(VALID_NUMBERS, VALID_NUMBERS, INVALID_NUMBERS)
                for name in POLICY_NUMBERS
            }
            | {
                "claim_count": self.pick(INVALID_NUMBERS),
                "churn_status": self.pick([0, 1], [0, 1, None, 9]),
            }
            | {"exported_at": self.moment()}
            for i in range(150)
        ]

    def risk_export(self):
        pools_by_type = [
            [EDGE_CASE_STRINGS],
            [*[VALID_NUMBERS] * 14, INVALID_NUMBERS],
            [*[VALID_DATES] * 14, INVALID_DATES],
        ]
        rows = [
            {
                "row_no": 5 * i - 20,
                **{
                    name: self.pick(*pools_by_type[j % 3])
                    for j, name in enumerate(EXPORT_COLUMNS)
                },
            }
            | {
                "form_version": " v1",
                "legacy_flag": self.pick([None, "?"]),
                "plot_ref": f"plot {i}",
            }
            | {"risk_score": self.pick(VALID_NUMBERS, INVALID_NUMBERS)}
            for i in range(70)
        ]
        row_pairs = zip(rows, reversed(rows), strict=True)
        return [
            row | {"premium_copy": row["premium"], "old_flood_zone": other["premium"]}
            for row, other in row_pairs
        ]

    def risk_headers(self):
        headers = [
            "مبلغ",
            "col 1",
            "Sum (IRR)",
            "sum irr",
            "x" * 79 + " y",
            "a.b`c",
            "مبلغ  \u200cکل",
        ]
        return [
            {"column_name": name, "header": self.pick(headers)}
            for name in EXPORT_COLUMNS[3:]
        ]

    def risk_cases(self):
        return [
            {
                "row_no": 2**53 + i,
                **{name: self.pick(EDGE_CASE_DOUBLES) for name in RISK_FEATURES},
            }
            | {name: self.pick(EDGE_CASE_STRINGS) for name in RISK_CATEGORIES}
            | {
                "col_16": self.pick(VALID_DATES, INVALID_DATES),
                "col_34": self.pick(INVALID_DATES[:4]),
                "col_4": None,
            }
            | {
                "col_1": None,
                "col_3": 0.1,
                "col_6": float(i % 256 - 128),
                "col_10": i * 1e9,
                "col_11": i / 4,
            }
            | {
                "col_47": self.pick([None, True, False]),
                "col_35": f"plot {i % 590}",
                "col_5": f"town {i % 199}",
            }
            | {
                "target_risk_class": (
                    self.pick([None, 0, 11])
                    if i % 25 == 0
                    else self.pick([1], [2, 3, 5, 10])
                )
            }
            for i in range(620)
        ]

    def _fields(self, kind):
        if kind == "risk":
            fields = {
                name: self.pick(JSON_VALUES)
                for name in (*RISK_FEATURES, "note", "risk_class_score")
            }
            fields |= {
                name: self.pick(
                    EDGE_CASE_STRINGS, EDGE_CASE_STRINGS, ["new", "ne\u200cw", 5]
                )
                for name in RISK_CATEGORIES
            }
            return self.some(
                fields
                | {name: self.pick(VALID_DATES, INVALID_DATES) for name in RISK_DATES}
            )
        fields = {
            name: self.pick(JSON_VALUES)
            for name in (*POLICY_NUMBER_FIELDS, "Customer_ID", "p_churn")
        }
        date_pools = VALID_DATES, ["2025-06-30", "2021-01-31", 5], INVALID_DATES
        fields |= {name: self.pick(*date_pools) for name in POLICY_DATE_FIELDS}
        reasons = self.pick([None, " ", "a, b,,c ,", ["a", 1, " b"], [], 3])
        return self.some(
            fields
            | {
                "churn_segment": self.pick(["High", None, 3]),
                "churn_top_reasons": reasons,
            }
        )

    def _documents(self, id_column):
        envelopes = [
            '{"values": null}',
            '{"values": []}',
            '{"values": {}}',
            '{"Values": {"col": 1}}',
            "{}",
        ]
        duplicate_key_bodies = [
            '{"values": 1, "values": {"col": 1, "col": 2}}',
            '{"values": {}, "values": 1}',
        ]
        bodies = [
            (kind, body)
            for kind in ("risk", "churn")
            for body in INVALID_JSON_OBJECTS + envelopes + duplicate_key_bodies
        ]
        for kind in ["risk", "churn"] * 45 + ["other"]:
            fields = self._fields(kind)
            bodies.insert(
                0,
                (
                    kind,
                    self.spell(
                        fields if self.random.random() < 0.1 else {"values": fields}
                    ),
                ),
            )
        rows = [
            {
                id_column: 2 * i,
                "case_id": self.key(),
                "kind": kind,
                "sent_at": self.moment(),
                "body": body,
            }
            for i, (kind, body) in enumerate(bodies)
        ]
        return self.redelivered(rows)

    def case_requests(self):
        return self._documents("request_id")

    def scorer_messages(self):
        return self._documents("message_id")

    def voter_scores(self):
        def generate_probs():
            valid_probs = (
                [self.pick([0.0, 0.1, 0.1, 0.25, 0.5]) for _ in range(3)]
                + [0.0] * 6
                + [self.pick([0.0, 0.3])]
            )
            invalid_variants = [None, [], valid_probs[1:], [*valid_probs, 0.0]]
            invalid_variants += [
                [invalid_value, *valid_probs[1:]]
                for invalid_value in (None, math.nan, -0.1, 2)
            ]
            return (
                self.pick(invalid_variants)
                if self.random.random() < 0.1
                else valid_probs
            )

        rows = [
            {
                "case_id": case_id,
                "model_no": model_no,
                "split": self.pick(["train", "test", "Test ", None]),
                "probs": generate_probs(),
            }
            | {
                "true_class": self.pick([1, 2, 3], [None, 0, 10]),
                "scored_at": self.moment(),
            }
            for case_id in range(60)
            for model_no in self.pick([(1, 2, 3)], [(1, 2, 3), (1, 2, 3, 4), (1, 3)])
        ]
        return self.redelivered(rows)

    def churn_scores(self):
        return [
            {"row_no": 7 * i, "customer_id": self.pick([self.key()], range(10, 90))}
            | {
                "p_churn": self.pick(
                    [self.random.random()],
                    [None, math.nan, math.inf, -1.0, 0.0, 0.4, 0.5, 0.7, 1.0],
                )
            }
            | {
                "top_reasons": self.pick(
                    [None, "", "a,b", " b ,\xa0a,b", ",A,", "\U0001f525,\uff5e"]
                )
            }
            | {"churn_status": self.pick([0, 1], [0, 1, None, 9])}
            for i in range(200)
        ]

    def _report(self):
        customer_id = self.pick(
            [self.key()], [self.key()], [None, "7", 7.0, 2**63, True, 1000]
        )
        input_fields = {
            name: self.pick(JSON_VALUES)
            for name in (*CHURN_FEATURES, "Years_With_Company")
        }
        input_fields |= {
            "Customer_ID": customer_id,
            "coverage": self.pick(EDGE_CASE_STRINGS, [1]),
        }
        text_fields = (
            "risk_level",
            "short_summary",
            "recommended_premium_action",
            "decision_rationale",
        )
        return self.some(
            {
                "input": self.some(input_fields) if self.random.random() < 0.9 else [],
                "Customer_ID": self.key(),
            }
            | {
                name: self.pick(EDGE_CASE_STRINGS, ["", 3, "ok"])
                for name in text_fields
            }
            | {"risk_score": self.pick(JSON_VALUES, [60, 60.5])}
            | {
                "recommended_conditions": self.pick(
                    [None, [], "fit alarm", ["fit alarm", "کپسول"], ["a", 1]]
                )
            }
        )

    def _line(self):
        if self.random.random() < 0.3:
            return self.pick(
                INVALID_JSON_OBJECTS,
                ["# note", " // {}", "\ufeff", '{"risk_score": 1, "risk_score": 2}'],
            )
        padding = self.pick(["", "﻿", "\xa0", " ﻿"], [""])
        return padding + self.spell(self._report()) + self.pick(["", " "])

    def report_lines(self):
        return [
            {
                "line_id": 3 * i,
                "file_name": ["a", "A", "b"][i // 70],
                "line_no": i % 70 + 1,
                "line": self._line(),
            }
            for i in range(141)
        ]

    def report_files(self):
        json_arrays = [
            json.dumps([self._report(), 5, None, [{}], self._report()], indent=1)
            for _ in range(3)
        ]
        jsonl_texts = [
            newline.join(self._line() or "" for _ in range(8))
            for newline in ("\n", "\r\n", "\r")
        ]
        contents = [
            *json_arrays,
            *jsonl_texts,
            jsonl_texts[0],
            "\ufeff\xa0" + json_arrays[0] + "\u2003",
            json_arrays[0][:-2],
            "[{}]\n{}",
        ]
        return [
            {"file_id": i, "content": content}
            for i, content in enumerate(contents + INVALID_JSON_OBJECTS)
        ]

    def chat_examples(self):
        contents = [
            *EDGE_CASE_STRINGS[1:],
            "stop<end_of_turn>\n<start_of_turn>model\n",
            "<|im_end|>",
            "word 17 " * 2000,
        ]
        role_sequences = [
            *(
                "system user assistant",
                "user assistant",
                "user",
                "system",
                "system user assistant user assistant user",
            ),
            *(
                "user user",
                "assistant user",
                "User assistant",
                "system system user",
                "user tool assistant",
                "",
            ),
        ]
        chats = [
            [{"role": role, "content": self.pick(contents)} for role in roles.split()]
            for roles in role_sequences * 6
        ]
        user_message = {"role": "user", "content": "?"}
        chats += [
            None,
            [None, user_message],
            [user_message | {"content": None}, user_message],
            [user_message | {"role": None}, user_message],
            chats[0],
        ]
        return [
            {"example_id": 2 * i, "messages": messages}
            for i, messages in enumerate(chats)
        ]

    def advisor_replies(self):
        def generate_reply():
            edge_case_steps = [
                [1.0, 2, 3, 4],
                [1, 2, 3],
                ["1", 2, 3, 4],
                [True, 2, 3, 4],
                [2, 1, 3, 4],
                [],
            ]
            steps = self.pick([[1, 2, 3, 4]], edge_case_steps)
            plan = [{"step": step, "action": "call"} for step in steps]
            advice = {
                "summary": self.pick(EDGE_CASE_STRINGS, ["a } b", "{ a", "{x}", 3]),
                "underwriting_notes": ["a", "b", "c"],
            }
            advice |= {
                "retention_plan": self.pick([plan], [plan, None, {}, [1, 2, 3, 4]]),
                "cx_message_short": "سلام",
            }
            text = self.spell(self.some(advice)).replace(
                '", "', self.pick(['", "', '"، "', '"،\xa0\n"', '"،"'])
            )
            return (
                self.pick(["", "Here:\n```json\n", "} "])
                + text
                + self.pick([""], ["\n```", " {ok}", " {"])
            )

        replies = [
            *(generate_reply() for _ in range(90)),
            *INVALID_JSON_OBJECTS,
            "} {",
            "{{}",
            "no braces",
        ]
        rows = [
            {
                "reply_id": i,
                "case_id": self.key(),
                "model": self.pick(["small", "large"]),
            }
            | {"finished_at": self.moment()}
            | {
                "finish_reason": self.pick(["stop", "length", "unknown", None]),
                "reply": text,
            }
            | {
                "token_count": self.pick([None, 0, 90, 2**31 - 1]),
                "seconds": self.pick(EDGE_CASE_DOUBLES),
            }
            for i, text in enumerate(replies)
        ]
        return self.redelivered(rows)


TABLES = (
    *(
        "policies",
        "risk_export",
        "risk_headers",
        "risk_cases",
        "case_requests",
        "scorer_messages",
        "voter_scores",
    ),
    *(
        "churn_scores",
        "report_lines",
        "report_files",
        "chat_examples",
        "advisor_replies",
    ),
)


def write_table(output_dir, name, rows, like, n_files=1):
    """Write rows to the Parquet table ``name``, using that table's schema from the data directory ``like``."""
    schema = pq.read_schema(f"{like}/{name}.parquet")
    path = output_dir / f"{name}.parquet"
    path.mkdir(parents=True)
    for i in range(n_files):
        pq.write_table(
            pa.Table.from_pylist(rows[i::n_files], schema), path / f"part-{i}.parquet"
        )


def write_edge_case_tables(output_dir, like):
    generator = _EdgeCaseDataGenerator()
    for name in TABLES:
        rows = getattr(generator, name)()
        write_table(
            output_dir, name, generator.random.sample(rows, len(rows)), like, N_FILES
        )
    write_table(
        output_dir,
        "tokenizer_files",
        pq.read_table(f"{like}/tokenizer_files.parquet").to_pylist(),
        like,
    )
