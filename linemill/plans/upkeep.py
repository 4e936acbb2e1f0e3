"""Queries that audit and load raw input, and merge incremental batches into stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import loads, merges
from linemill.operators import audit
from linemill.plans.inputs import DataFolder
from linemill.sinks.store import Store
from linemill.sources.posts import FIELDS as POST_FIELDS


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and duplicate lines per input table and delivery month."""
    data = DataFolder(spark, data_dir)
    link_audit = audit.audit_lines(
        data.table("link_lines"), "link_lines", audit.link_status
    )
    post_audit = audit.audit_lines(
        data.table("post_lines"), "post_lines", audit.post_status
    )
    visit_audit = audit.audit_lines(
        data.table("visit_lines"), "visit_lines", audit.visit_status
    )
    return link_audit.union(post_audit).union(visit_audit)


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load adjacency lines into a typed table, quarantining malformed records."""
    data = DataFolder(spark, data_dir)
    links = loads.load_links(data.table("link_lines"), data.new_path("links"))
    return links.select("line_id", "page", "links")


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load post lines into a typed table, quarantining malformed records."""
    data = DataFolder(spark, data_dir)
    posts = loads.load_posts(data.table("post_lines"), data.new_path("posts"))
    return posts.select("line_id", *POST_FIELDS)


def load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visitor log into a typed table, parsing its inconsistently formatted timestamps."""
    data = DataFolder(spark, data_dir)
    visits = loads.load_visits(data.table("visit_lines"), data.new_path("visits"))
    name_cols = ("name_last", "name_first", "name_mid", "visitee_last", "visitee_first")
    return visits.select("line_id", *name_cols, "appt_ts", "arrived", "minutes_early")


def merge_recrawled_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quarterly crawl batches and return each page's current links."""
    data = DataFolder(spark, data_dir)
    store = _merge_deliveries(
        data.deliveries("link_lines"), data.new_path("links"), merges.recrawled_links
    )
    return store.read("links")


def refresh_in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored in-link counts from later crawls and return them with each page's delta."""
    data = DataFolder(spark, data_dir)
    path = data.new_path("in-links")
    history, *increments = data.deliveries("link_lines")
    before = merges.merge_delivery(history, path, merges.in_link_counts)
    after = (
        _merge_deliveries(increments, path, merges.in_link_counts)
        if increments
        else before
    )
    return merges.in_link_gains(before.read("in_links"), after.read("in_links"))


def number_named_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the graph's page names with stable integer IDs, assigned incrementally per batch."""
    data = DataFolder(spark, data_dir)
    batches = data.deliveries("named_link_lines")
    return _merge_deliveries(
        batches, data.new_path("numbering"), merges.numbered_pages
    ).read("links")


def merge_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge post edits into an SCD Type 2 history of every version and its validity period."""
    data = DataFolder(spark, data_dir)
    store = _merge_deliveries(
        data.deliveries("post_lines"), data.new_path("posts"), merges.post_history
    )
    return store.read("history")


def merge_visit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked visits after applying corrections as updates and cancellations as deletes."""
    data = DataFolder(spark, data_dir)
    path = data.new_path("bookings")
    store = _merge_deliveries(
        data.deliveries("visit_lines"), path, merges.visit_corrections
    )
    return merges.booked_visits(store)


def _merge_deliveries(
    batches: Sequence[DataFrame], path: str, merge_fn: Callable
) -> Store:
    for batch in batches:
        store = merges.merge_delivery(batch, path, merge_fn)
    return store
