"""Streaming jobs that incrementally update the visitor log tables."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
)

from linemill.functions.times import day_of, month_of
from linemill.operators.visits import punctuality, visitors
from linemill.operators.visits.selection import filter_booked
from linemill.sinks.outputs import cached
from linemill.sinks.store import Update
from linemill.sources.faults import filter_valid, filter_rejected
from linemill.sources.visits import classify_visits, parse_visits, with_visit_fields
from linemill.streaming.runtime import RESULT, StreamingJob

_SECONDS_PER_DAY = 86_400


def ingest(lines: DataFrame, folder: str, every: str | None = None) -> StreamingJob:
    """Deduplicate and append lines with a parseable appointment; send the rest to ``quarantine``.

    Duplicates can arrive arbitrarily late, so each batch is deduplicated against the target table.
    They share an appointment time, so only the batch's ``appt_month`` values are read.
    """
    time_cols = ("appt_ts", "minutes_early", "appt_month")
    classified = (
        classify_visits(lines, ["no_appointment"])
        .withColumn("appt_month", month_of("appt_ts"))
        .select(*lines.columns, *time_cols, "reason")
    )

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        with cached(batch_df):
            metrics = Observation()
            observed = batch_df.observe(
                metrics,
                expr("cast(collect_set(appt_month) AS array<string>) AS months"),
                expr(
                    "coalesce(sum(if(reason IS NULL, octet_length(line), 0)), 0) AS size"
                ),
            )
            update.append("quarantine", filter_rejected(observed, lines.columns))
            months = metrics.get["months"]
            size = metrics.get["size"]

            candidates = filter_valid(batch_df).withColumn("stored", lit(False))
            if RESULT in update:
                month_filter = col("appt_month").isin(
                    [lit(m).cast("date") for m in months]
                )
                existing = update.read_matching(RESULT, candidates, ["line"]).filter(
                    month_filter
                )
                existing = existing.selectExpr("line", "true AS stored")
                candidates = candidates.unionByName(existing, allowMissingColumns=True)
            # Deduplicate within the batch and against existing rows in a single shuffle.
            deduplicated = candidates.groupBy("line").agg(
                F.min("file_date").alias("file_date"),
                struct(*(F.min(name).alias(name) for name in time_cols)).alias("times"),
                F.max("stored").alias("stored"),
            )
            # The line already contains the names, so extract them only after the shuffle.
            new_rows = with_visit_fields(deduplicated.filter("NOT stored"))
            new_rows = new_rows.select(
                "line", "file_date", "visitor", "visitee", "times.*"
            )
            update.append(
                RESULT,
                new_rows,
                by=["line"],
                within=["appt_month"],
                expected_bytes=size,
            )

    job = StreamingJob(lines.sparkSession, folder, every)
    return job.update_tables(classified, "append", process_batch)


def hourly_punctuality(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain the hourly punctuality report, overwriting its 24 rows after each batch."""
    return StreamingJob(lines.sparkSession, folder, every).update_tables(
        punctuality.hourly_punctuality(parse_visits(lines)),
        "complete",
        lambda batch_df, update: update.replace(RESULT, batch_df.repartition(1)),
    )


def visitor_history(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain each visitor's first and last appointment, appointment count and latest visitee."""
    history = visitors.latest_visits(parse_visits(lines))
    return StreamingJob(lines.sparkSession, folder, every).upsert_result(
        history, "visitor"
    )


def daily_visits(
    lines: DataFrame, folder: str, every: str | None = None, open_days: int = 7
) -> StreamingJob:
    """Count visits per feed and appointment day, accepting data up to ``open_days`` days late.

    Files must arrive in ``file_date`` order. Future-dated lines and lines past the lateness limit
    go to the side table ``diverted``. They are filtered out before the watermark is applied, so a
    mistyped year cannot advance it, and state is evicted only for finalized days.
    """
    reason_sql = f"""CASE WHEN file_date < day THEN 'future_dated'
                      WHEN datediff(file_date, day) > {open_days} THEN 'too_late' END"""
    classified = (
        filter_booked(parse_visits(lines), *lines.columns, "arrival_ts")
        .withColumn("day", day_of("appt_ts"))
        .withColumn("reason", expr(reason_sql))
    )
    midnight = timestamp_seconds(unix_date("day").cast("bigint") * _SECONDS_PER_DAY)
    counts = (
        filter_valid(classified)
        .withColumn("midnight", midnight)
        .withWatermark("midnight", f"{open_days + 1} days")
        .groupBy("feed", "day", "midnight")
        .agg(count("*").alias("visits"), count("arrival_ts").alias("arrived"))
        .drop("midnight")
    )
    return (
        StreamingJob(lines.sparkSession, folder, every)
        .upsert_result(counts, "feed", "day")
        .divert(filter_rejected(classified, lines.columns), "diverted")
    )


def visitor_sessions(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Sessionize visits by visitor. Arbitrarily late data can still extend or merge sessions.

    Spark's session windows need a watermark or a rewrite of all sessions in every batch. Instead,
    each batch is merged with its visitors' existing sessions, and only changed rows are written.
    """
    keys = ["visitor", "first_appt"]

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        with cached(visitors.build_partial_sessions(batch_df)) as partial_sessions:
            existing = update.read_matching(RESULT, partial_sessions, ["visitor"])
            merged = visitors.merge_sessions(existing.unionByName(partial_sessions))
            # Comparing counts is enough: a changed session gains visits or its key disappears.
            changes = merged.join(
                existing.select(*keys, col("visits").alias("had")), keys, "full"
            )
            changes = changes.filter("NOT visits <=> had").drop("had")
            update.upsert(
                RESULT, changes, keys, delete=col("visits").isNull(), by=["visitor"]
            )

    appointments = parse_visits(lines).select("visitor", "appt_ts")
    job = StreamingJob(lines.sparkSession, folder, every)
    return job.update_tables(appointments, "append", process_batch)
