"""The command line: ``python -m emberline COMMAND``, or ``spark-submit emberline/__main__.py COMMAND``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from emberline import plans, streaming
from emberline.functions import chat
from emberline.functions.scores import N_REASONS
from emberline.models.churn import DEFAULT_RECIPE, RECIPES
from emberline.operators.cleaning import clean_export
from emberline.operators.repair import CLIP_QUANTILES
from emberline.operators.retention import DEFAULT_POLICY, RetentionPolicy
from emberline.plans import (
    churn_scoring,
    churn_training,
    export,
    finetuning,
    prompts,
    risk_scoring,
)
from emberline.plans.risk_training import SEARCHES, TRAINERS, train_risk
from emberline.schema import AS_OF, CUSTOMER_FIELD, EXPORT_COLUMNS
from emberline.sources import inputs
from emberline.sources.files import read_csv_or_table
from emberline.sources.tables import write_table
from emberline.streaming.runner import Pace

log = logging.getLogger(__name__)

# Recording the Python call site of every expression would slow down the building of wide plans.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _is_folder_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [it.name for it in parameters if it.default is it.empty] == [
        "spark",
        "data_dir",
    ]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The batch and streaming jobs by name: the functions that need only a session and a data folder."""
    jobs = {}
    for package in plans, streaming:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(
                inspect.getmembers(importlib.import_module(module.name), _is_folder_job)
            )
    return jobs


def _build_retention_policy(args: argparse.Namespace) -> RetentionPolicy:
    return RetentionPolicy(
        max_discount_pct=args.max_discount, per_case=args.per_case_limits
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a batch or streaming job on a folder of tables, and write its result."""
    job = discover_jobs()[args.job]
    accepted = inspect.signature(job).parameters
    offered = {
        "out_dir": args.output,
        "model_dir": args.model,
        "tokenizer_path": args.tokenizer,
        "pace": Pace(args.interval),
    }
    result = job(
        spark,
        args.input,
        **{name: value for name, value in offered.items() if name in accepted},
    )
    write_table(result, f"{args.output}/result")


def _ingest_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the raw underwriting CSV into the table risk_export."""
    export.ingest_export(spark, args.input, args.names, args.output)


def _clean_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a raw CSV or table, and write its cleaned and model-ready forms."""
    raw = read_csv_or_table(spark, args.input)
    headers = (
        export.get_csv_headers(spark.read.parquet(args.headers), raw.columns)
        if args.headers
        else {}
    )
    cleaned = clean_export(
        raw,
        headers,
        target=args.target,
        target_required=not args.target_optional,
        cap_shares=args.cap_shares,
        only_true_copies=args.only_true_copies,
    )
    export.write_clean_export(cleaned, headers, args.output)


def _train_risk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save a risk model, in a new folder for each run."""
    run_dir = f"{args.output}/{args.kind}-{datetime.now(UTC):%Y%m%d-%H%M%S}"
    wishes = {
        "n_trials": args.trials,
        "patience": args.patience,
        "min_gain": args.min_gain,
    }
    given = {name: value for name, value in wishes.items() if value is not None}
    options = (
        {"space": replace(SEARCHES[args.kind], **given)}
        if args.kind in SEARCHES
        else {}
    )
    train_risk(
        read_csv_or_table(spark, args.input),
        args.kind,
        run_dir,
        target=args.target,
        **options,
    )
    log.info("saved %s/model", run_dir)


def _score_risk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give every row of a CSV or table a risk class."""
    risk_scoring.score_cases(
        read_csv_or_table(spark, args.input), args.model, args.output
    )


def _answer_risk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer JSON risk requests with a result document each."""
    risk_scoring.score_risk_requests(
        inputs.read_requests(spark, args.input, "risk"), args.model, args.output
    )


def _train_churn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, calibrate, evaluate and save a churn model."""
    churn_training.train_churn(
        spark, args.input, args.output, args.kind, args.test_share
    )


def _score_churn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add churn probability, segment and reasons to every policy."""
    policies = inputs.read_policies(spark, args.input)
    scored = churn_scoring.score_policies(
        policies,
        args.model,
        n_reasons=args.reasons,
        n_explained=args.explained_rows,
        as_of=args.as_of,
    )
    churn_scoring.write_scored_policies(scored, args.output)


def _answer_churn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer JSON churn requests with a result document each."""
    requests = inputs.read_requests(spark, args.input, "churn")
    churn_scoring.score_churn_requests(requests, args.model, args.output, args.as_of)


def _build_blocks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Combine risk and churn result documents into the language model's input blocks."""
    messages = inputs.read_results(spark, args.risk, args.churn)
    prompts.build_input_blocks(
        messages, args.output, policy=_build_retention_policy(args), as_of=args.as_of
    )


def _build_sft(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pair underwriting reports with churn scores into a fine-tuning set."""
    lines = inputs.read_reports(spark, args.reports, args.key)
    scores = inputs.read_churn_scores(spark, args.scores, args.key)
    wording = {
        "policy": _build_retention_policy(args),
        "system_prompt": args.system_prompt,
    }
    finetuning.build_sft_dataset(
        lines, scores, args.output, keyed=bool(args.key), strict=args.strict, **wording
    )


def _render_chats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Render chats into training text: turns with their trained spans, or tagged text with a holdout."""
    write = (
        finetuning.write_masked_texts
        if args.format == "turns"
        else finetuning.write_holdout_texts
    )
    write(inputs.read_chats(spark, args.input), args.output)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a language model over the prompt of every case that has both results."""
    messages = inputs.read_results(spark, args.risk, args.churn)
    prompt = chat.turn_prompt if args.format == "turns" else chat.tagged_prompt
    wording = {
        "prompt": prompt,
        "policy": _build_retention_policy(args),
        "system_prompt": args.system_prompt,
        "as_of": args.as_of,
    }
    prompts.advise_cases(
        messages, args.loader, pkgutil.resolve_name(args.loader), args.output, **wording
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberline", description="Spark jobs for fire-insurance underwriting."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *paths: str) -> Callable[..., argparse.Action]:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for path in *paths, "output":
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        return options.add_argument

    def add_limits(add: Callable[..., argparse.Action]) -> None:
        add(
            "--max-discount",
            type=int,
            default=DEFAULT_POLICY.max_discount_pct,
            metavar="PERCENT",
        )
        add(
            "--per-case-limits",
            action="store_true",
            help="state each case's own discount cap and actions",
        )

    as_of = {
        "default": AS_OF,
        "metavar": "DATE",
        "help": "stands in for an absent expiry (default: %(default)s)",
    }
    target = {"metavar": "COLUMN", "help": "found by its usual names if not given"}
    chat_format = {"choices": ("turns", "tagged"), "default": "turns"}

    add = command(_run, "input")
    add(
        "job",
        choices=sorted(discover_jobs()),
        metavar="JOB",
        help="one of: %(choices)s",
    )
    add("--model", metavar="PATH", help="a saved model, for the scoring streams")
    add(
        "--tokenizer", metavar="PATH", help="a tokenizer.json, for finetune_token_masks"
    )
    add(
        "--interval",
        help='keeps a stream running, looking for files this often, such as "30 seconds"',
    )

    add = command(_ingest_export, "input")
    add(
        "--names",
        nargs="+",
        default=EXPORT_COLUMNS,
        help="replace the header by position",
    )

    add = command(_clean_export, "input")
    add(
        "--headers",
        metavar="PATH",
        help="a table of column_name and header, to title the written files",
    )
    add("--target", **target)
    add(
        "--target-optional",
        action="store_true",
        help="go on if the table has no target",
    )
    add(
        "--cap-shares",
        nargs=2,
        type=float,
        default=CLIP_QUANTILES,
        help="the quantiles to clip to; 0 1 clips nothing",
    )
    add(
        "--only-true-copies",
        action="store_true",
        help="keep columns that hold the same values in other rows",
    )

    add = command(_train_risk, "input")
    add("--kind", choices=list(TRAINERS), default="ensemble")
    add("--target", **target)
    add(
        "--trials",
        type=int,
        help=f"settings to try, for the kinds that search: {', '.join(SEARCHES)}",
    )
    add(
        "--patience",
        type=int,
        metavar="ROUNDS",
        help="how long these boost on without improving",
    )
    add(
        "--min-gain",
        type=float,
        help="the fall in validation log loss that counts as improving",
    )

    command(_score_risk, "input", "model")
    command(_answer_risk, "input", "model")

    add = command(_train_churn, "input")
    add("--kind", choices=list(RECIPES), default=DEFAULT_RECIPE)
    add("--test-share", type=float, default=0.2)

    add = command(_score_churn, "input", "model")
    add(
        "--reasons",
        type=int,
        default=N_REASONS,
        help="reasons per row; 0 switches them off",
    )
    add("--explained-rows", type=int, help="give reasons to only this many random rows")
    add("--as-of", **as_of)

    add = command(_answer_churn, "input", "model")
    add("--as-of", **as_of)

    add = command(_build_blocks, "risk", "churn")
    add("--as-of", **as_of)
    add_limits(add)

    add = command(_build_sft, "reports", "scores")
    add(
        "--key",
        metavar="FIELD",
        help=f"a field such as {CUSTOMER_FIELD}; without it, rows pair by position",
    )
    add("--strict", action="store_true", help="fail on a bad report line")
    add("--system-prompt", default=chat.SYSTEM_PROMPT, metavar="TEXT")
    add_limits(add)

    add = command(_render_chats, "input")
    add("--format", **chat_format)

    add = command(_generate, "risk", "churn")
    add(
        "--loader",
        required=True,
        metavar="MODULE:FUNCTION",
        help="loads the model, once in each task",
    )
    add("--format", **chat_format)
    add("--system-prompt", default=chat.SYSTEM_PROMPT, metavar="TEXT")
    add("--as-of", **as_of)
    add_limits(add)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("emberline").config(map=SESSION_SETTINGS)
    args.action(SparkSession.getActiveSession() or builder.getOrCreate(), args)
