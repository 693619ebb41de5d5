"""Jobs that keep stored tables current by upserting incremental batches."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, expr, substring, xxhash64

from emberline.operators.churn_features import current_policies
from emberline.operators.keys import keep_latest
from emberline.operators.replies import get_advice_field, with_parsed_advice
from emberline.schema import ROW_ID
from emberline.sources.storage import resolve_output_dir, create_scratch_dir
from emberline.sources.stored_table import StoredTable, merge_together
from emberline.sources.tables import read_table, write_table


def split_into_monthly_batches(
    df: DataFrame, timestamp_column: str, id_column: str
) -> Iterator[tuple[str, DataFrame]]:
    """Split a table into calendar-month batches, oldest first, for a backfill.

    A batch ID combines the month, row count and a hash of the row IDs. A restart therefore skips merged months,
    but reprocesses a month if rows have been added since. The source is read once and staged, partitioned by month.
    """
    month = substring(col(timestamp_column).cast("string"), 1, 7)
    staged = write_table(
        df.withColumn("_month", month),
        f"{create_scratch_dir(df.sparkSession)}/months",
        "_month",
    )
    month_stats = staged.groupBy("_month").agg(count("*"), bit_xor(xxhash64(id_column)))
    for month, n_rows, digest in sorted(month_stats.collect()):
        yield f"{month}/{n_rows}/{digest}", staged.filter(col("_month") == month).drop(
            "_month"
        )


def policy_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the stored table of current policy terms, which keeps the latest exported row per policy key."""
    return StoredTable(spark, f"{out_dir}/current_policies", current_policies)


def policy_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the policy export into the current policies table in monthly batches, and return that table."""
    table = policy_table(spark, resolve_output_dir(spark, out_dir, "policy-upsert"))
    policies = read_table(spark, data_dir, "policies")
    table.create(policies)
    for batch_id, batch in split_into_monthly_batches(policies, "exported_at", ROW_ID):
        table.merge(batch, batch_id)
    table.compact()
    return table.read()


def case_advice_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the reply log in monthly batches and return the table of the latest valid advice per case.

    Replies without valid advice or a case ID never overwrite existing rows and are quarantined in ``set_aside``.
    """
    out = resolve_output_dir(spark, out_dir, "advice-upsert")
    keep_latest_per_case = partial(
        keep_latest, keys=["case_id"], order=["finished_at", "reply_id"]
    )
    advice_table = StoredTable(spark, f"{out}/case_advice", keep_latest_per_case)
    quarantine_table = StoredTable(spark, f"{out}/set_aside", lambda df: df.distinct())
    replies = read_table(spark, data_dir, "advisor_replies")
    metadata_columns = ("case_id", "reply_id", "model", "finished_at")
    is_valid = "status = 'ok' AND case_id IS NOT NULL"

    def validate_batch(batch: DataFrame) -> DataFrame:
        advice_fields = get_advice_field("summary"), get_advice_field(
            "cx_message_short"
        )
        raw_text = expr(f"IF({is_valid}, NULL, reply) AS reply")
        return with_parsed_advice(batch).select(
            *metadata_columns, *advice_fields, "status", raw_text
        )

    routes = {
        advice_table: lambda validated: validated.filter(is_valid).drop(
            "status", "reply"
        ),
        quarantine_table: lambda validated: validated.filter(
            f"NOT ({is_valid})"
        ).select(*metadata_columns, "status", "reply"),
    }
    advice_table.create(routes[advice_table](validate_batch(replies)))
    for batch_id, batch in split_into_monthly_batches(
        replies, "finished_at", "reply_id"
    ):
        merge_together(validate_batch(batch), routes, batch_id)
    advice_table.compact()
    return advice_table.read()
