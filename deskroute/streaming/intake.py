"""Streaming jobs that ingest new tasks and maintain daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from deskroute.functions.text import has_text, derive_title
from deskroute.operators.cleaning import find_blank_submissions
from deskroute.schemas import SUBMISSIONS, to_ddl
from deskroute.sources.layout import resolve_output_folder
from deskroute.streaming.copies import first_deliveries
from deskroute.streaming.runner import ANY_ORDER, StreamJob
from deskroute.streaming.tables import AppendTable, UpsertTable

__all__ = ["stream_daily_breakdown", "stream_intake"]

NO_LABEL = "(none)"


def accepted_table(folder: str) -> AppendTable:
    """Return the table of non-blank submissions and their titles."""
    return AppendTable(f"{folder}/accepted", f"{to_ddl(SUBMISSIONS)}, title string")


def rejected_table(folder: str) -> AppendTable:
    """Return the table of rejected submissions and their rejection reasons."""
    return AppendTable(f"{folder}/rejected", f"{to_ddl(SUBMISSIONS)}, reason string")


def daily_counts_table(folder: str) -> UpsertTable:
    """Return the table of daily submission counts by reporter-provided category and priority."""
    schema = (
        "submitted_on date, category string, priority string, submission_count long"
    )
    return UpsertTable(
        f"{folder}/daily_counts", schema, keys=("submitted_on", "category", "priority")
    )


def intake_job(folder: str) -> StreamJob:
    """Build a job that splits submissions into the accepted and rejected tables."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted = batch_df.filter(has_text("description")).withColumn(
            "title", derive_title("description")
        )
        accepted_table(folder).append(accepted, batch_id)
        rejected_table(folder).append(find_blank_submissions(batch_df), batch_id)

    return StreamJob("submissions", folder, first_deliveries, ingest_batch)


def daily_breakdown_job(folder: str) -> StreamJob:
    """Build a job that maintains daily counts. Late submissions update the count for their submission date."""
    table = daily_counts_table(folder)

    def count_by_day(submissions: DataFrame) -> DataFrame:
        eligible = submissions.filter(
            col("submitted_at").isNotNull() & has_text("description")
        ).select(
            "submission_id",
            col("submitted_at").cast("date").alias("submitted_on"),
            *(
                coalesce(label, lit(NO_LABEL)).alias(label)
                for label in ("category", "priority")
            ),
        )
        return (
            first_deliveries(eligible)
            .groupBy(*table.keys)
            .agg(count("*").alias("submission_count"))
        )

    return StreamJob("submissions", folder, count_by_day, table.upsert)


def stream_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest a stream of new tasks: deduplicate, reject blank descriptions and derive titles for the rest.

    Submissions are appended to the ``accepted`` table or, with a reason, to the ``rejected`` table. Returns one
    row per submission with its status.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream_intake')}/intake"
    intake_job(folder).run(spark, input_dir, ANY_ORDER, inbox)
    accepted = accepted_table(folder).read(spark).withColumn("status", lit("accepted"))
    rejected = rejected_table(folder).read(spark).withColumn("status", lit("rejected"))
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "submission_id", "team", "status", "title"
    )


def stream_daily_breakdown(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Aggregate a stream of new tasks into daily counts by category and priority, including all late data.

    Each non-blank submission is counted once, on its ``submitted_at`` date. Null labels are counted as ``(none)``.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream_daily_breakdown')}/daily_breakdown"
    daily_breakdown_job(folder).run(spark, input_dir, ANY_ORDER, inbox)
    return daily_counts_table(folder).read(spark)
