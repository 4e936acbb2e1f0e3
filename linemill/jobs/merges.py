"""Incrementally merge batches of raw lines (``line_id, file_date, line``) into stored tables.

A merge reads the batch and the affected stored rows, and writes only the changes. Merges are
atomic, and batches may arrive in any order. They are also idempotent: the store tracks merged line
ids and skips them if a batch is replayed in full or in part.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct, when

from linemill.operators.graph.edges import current_lines
from linemill.operators.ordered import with_row_number
from linemill.operators.posts import CONTENT_COLUMNS, build_post_versions
from linemill.operators.skew import find_hot_keys, salted_join
from linemill.sinks.outputs import kept_on_disk, write_lines
from linemill.sinks.store import Store, Update
from linemill.sinks.workspace import Workspace
from linemill.sources.faults import filter_valid, filter_rejected
from linemill.sources.links import format_adjacency_line, parse_links
from linemill.sources.posts import parse_posts
from linemill.sources.visits import classify_visits

_MERGED = "merged_lines"

_MIN_ID = -(2**63)


def merge_delivery(
    lines: DataFrame, store_path: str, merge_fn: Callable[[DataFrame, Update], object]
) -> Store:
    """Apply one of this module's merges to the store at ``store_path`` and return the store."""
    update = Update(lines.sparkSession, store_path)
    if _MERGED in update:
        min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        # Lines above the high-water mark are new, so the stored ids need not be scanned.
        if min_id is not None and update.is_applied(_MERGED, min_id):
            merged_ids_df = update.read(_MERGED).filter(
                col("line_id").between(min_id, max_id)
            )
            lines = lines.join(merged_ids_df, "line_id", "anti").select(*lines.columns)
            if lines.isEmpty():
                return update
    merge_fn(lines, update)
    metrics = Observation()
    update.append(
        _MERGED,
        lines.select("line_id").observe(metrics, F.max("line_id").alias("last")),
    )
    max_id = metrics.get["last"]
    update.commit(None if max_id is None else _MERGED, max_id)
    return update


def recrawled_links(lines: DataFrame, update: Update) -> None:
    """Upsert each page's latest line and crawl count into ``links``."""
    update.merge("links", current_lines(parse_links(lines)), ["page"], current_lines)


def in_link_counts(lines: DataFrame, update: Update) -> None:
    """Update ``links`` as in :func:`recrawled_links` and keep the ``in_links`` counts in sync.

    Each crawl subtracts the page's previous links from the counts and adds its new ones.
    """

    def sum_in_links(df: DataFrame) -> DataFrame:
        return df.groupBy("page").agg(F.sum("in_links").alias("in_links"))

    crawled_df = current_lines(parse_links(lines))
    with update.merging("links", crawled_df, ["page"], current_lines) as (
        old_df,
        new_df,
    ):
        added_df = new_df.selectExpr("explode(links) AS page", "1L AS in_links")
        removed_df = old_df.selectExpr("explode(links) AS page", "-1L AS in_links")
        deltas_df = sum_in_links(added_df.union(removed_df)).filter("in_links != 0")
        update.merge(
            "in_links", deltas_df, ["page"], sum_in_links, delete=col("in_links") == 0
        )


def numbered_pages(lines: DataFrame, update: Update) -> None:
    """Assign each page a stable surrogate key in ``names`` and store ``links`` using those ids.

    New names get the next sequential ids, ordered by earliest ``file_date`` and then by name. Each
    batch's id-encoded lines are also written as adjacency text under ``text/`` in the store.
    """
    workspace = Workspace(update.spark, "numbering")
    exploded_df = parse_links(lines, named=True).selectExpr(
        "line_id", "file_date", "posexplode(array_prepend(links, page)) AS (at, name)"
    )
    name_stats_df, metrics = workspace.save_measured(
        exploded_df.groupBy("name").agg(
            F.min("file_date").alias("day"),
            F.min("line_id").alias("line_id"),
            count("*").alias("uses"),
        ),
        names=count("*"),
        uses=F.max("uses"),
        first_line=F.min("line_id"),
    )
    known_df = update.read_matching(
        "names", name_stats_df.selectExpr("name", "0L AS id"), ["name"]
    )
    offset = update.read("name_count").first()[0] if "name_count" in update else 0
    joined_df = workspace.save(name_stats_df.join(known_df, "name", "left"))
    unmatched_df = joined_df.filter("id IS NULL").withColumn("whole", lit(0))
    new_df = with_row_number(
        unmatched_df, ["whole"], ["day", "name"], "number", metrics["names"]
    )
    new_df = update.append(
        "names", new_df.selectExpr("name", f"number + {offset} AS id"), by=["name"]
    )
    update.replace("name_count", new_df.selectExpr(f"count(*) + {offset} AS names"))

    ids_df = joined_df.filter("id IS NOT NULL").select("name", "id").union(new_df)
    hot_keys = find_hot_keys(name_stats_df, ["name"], "uses")
    encoded_df = update.append(
        "links",
        salted_join(
            exploded_df,
            ids_df,
            ["name"],
            "line_id",
            hot=hot_keys,
            largest=metrics["uses"] or 0,
        )
        .groupBy("line_id")
        .agg(
            expr("max(if(at = 0, name, null)) AS name"),
            expr("sort_array(collect_list(struct(at, id))).id AS ids"),
        )
        .selectExpr(
            "line_id", "name", "ids[0] AS page", "slice(ids, 2, size(ids)) AS links"
        ),
    )
    if metrics["names"]:
        write_lines(
            encoded_df,
            format_adjacency_line(),
            f"{update.path}/text/from={metrics['first_line']}",
        )
    workspace.clear()


def post_history(lines: DataFrame, update: Update) -> None:
    """Maintain ``history``, an SCD Type 2 table of post versions and their validity dates.

    The parsed ``lines`` are also stored, since a late-arriving batch can split an existing version.
    """
    batch_df = (
        parse_posts(lines)
        .filter("id IS NOT NULL")
        .select("id", "line_id", "file_date", struct(*CONTENT_COLUMNS).alias("content"))
    )
    previous_snapshot = Store(update.spark, update.path)
    batch_df = update.append("lines", batch_df, by=["id"])
    existing_df = previous_snapshot.read_matching("lines", batch_df, ["id"])
    # Versions closed before the batch's first line cannot have changed.
    min_line_id = batch_df.agg(F.min("line_id")).scalar()
    changed_df = build_post_versions(existing_df.unionByName(batch_df)).filter(
        col("closed_by").isNull() | (col("closed_by") >= min_line_id)
    )
    update.upsert("history", changed_df.drop("closed_by"), ["id", "version"])


def visit_corrections(lines: DataFrame, update: Update) -> None:
    """Upsert the latest line per booking and visitor into ``bookings``; see :func:`booked_visits`.

    A cancelled booking is kept as a tombstone so that an older line cannot restore it. Lines
    without a booking number or a parseable appointment time go to ``quarantine``.
    """
    key_cols = ["booking", "visitor"]
    value_cols = ["visitee", "appt_ts", "minutes_early", "cancelled"]
    classified_df = (
        classify_visits(lines, ["no_booking", "no_appointment"])
        .withColumn("cancelled", col("cancelled_ts").isNotNull())
        # Only quarantined rows need the raw line.
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
        .select(*lines.columns, *key_cols, *value_cols, "reason")
    )

    def keep_latest(df: DataFrame) -> DataFrame:
        latest_record = max_by(struct("line_id", *value_cols), "line_id").alias(
            "winner"
        )
        return df.groupBy(*key_cols).agg(latest_record).select(*key_cols, "winner.*")

    with kept_on_disk(classified_df):
        # Any stored row takes precedence over a line with a null id, so treat null as the minimum.
        min_id = F.min(coalesce("line_id", lit(_MIN_ID))).alias("first")
        metrics = Observation()
        update.append(
            "quarantine",
            filter_rejected(classified_df.observe(metrics, min_id), lines.columns),
        )
        # Stored rows older than the entire batch cannot supersede it; Parquet pushdown skips them.
        is_newer = col("line_id") >= lit(metrics.get["first"])
        update.merge(
            "bookings",
            keep_latest(filter_valid(classified_df)),
            key_cols,
            keep_latest,
            among=is_newer,
        )


def booked_visits(store: Store) -> DataFrame:
    """Return the bookings that have not been cancelled."""
    return store.read("bookings").filter("NOT cancelled").drop("cancelled")


def in_link_gains(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two ``in_links`` snapshots, returning both counts and the difference per page."""
    return (
        before_df.toDF("page", "in_links_before")
        .join(after_df.toDF("page", "in_links_after"), "page", "full")
        .fillna(0, ["in_links_before", "in_links_after"])
        .withColumn("gain", expr("in_links_after - in_links_before"))
    )
