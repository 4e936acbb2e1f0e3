"""Run the title and link reports as a single job."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from linemill import files
from linemill.jobs import links as link_jobs
from linemill.jobs import titles as title_jobs
from linemill.sinks.workspace import Workspace
from linemill.sources.faults import OnMalformed

# Aggregations shared between reports, as (count function, argument names).
_WORDS = (title_jobs.count_words, ("titles", "stop_words", "delimiters"))
_PAGES = (link_jobs.count_links, ("links", "on_malformed"))

# Report name -> (count function, its argument names, writer, extra writer argument names).
REPORTS = {
    "word_count": (*_WORDS, title_jobs.write_counts, ()),
    "top_words": (*_WORDS, title_jobs.write_top_words, ("n",)),
    "top_word_stats": (*_WORDS, title_jobs.write_top_stats, ("n",)),
    "orphan_pages": (*_PAGES, link_jobs.write_orphans, ()),
    "top_linked_pages": (*_PAGES, link_jobs.write_top_pages, ("n",)),
    "popularity_league": (*_PAGES, link_jobs.write_league, ("league",)),
}


def title_and_link_reports(
    spark: SparkSession,
    output: str,
    titles: str | None = None,
    stop_words: str | None = None,
    delimiters: str | None = None,
    links: str | None = None,
    league: str | None = None,
    only: Sequence[str] | None = None,
    n: int = 10,
    on_malformed: OnMalformed = "fail",
) -> None:
    """Write all six reports, or those listed in ``only``, each to ``output/<name>``.

    Titles and links are each read once. Arguments are validated before any report runs, and the
    job stops at the first failure.
    """
    job_args = {
        "titles": titles,
        "stop_words": stop_words,
        "delimiters": delimiters,
        "links": links,
        "league": league,
        "n": n,
        "on_malformed": on_malformed,
    }
    report_names = list(only or REPORTS)
    for name in report_names:
        if name not in REPORTS:
            raise ValueError(
                f"unknown report {name!r}; choose from {', '.join(REPORTS)}"
            )
        _, inputs, _, options = REPORTS[name]
        if missing := [
            argument for argument in inputs + options if job_args[argument] is None
        ]:
            raise ValueError(f"{name} needs {', '.join(missing)}")
        input_paths = filter(None, (titles, stop_words, delimiters, links, league))
        files.require_no_input_overlap(spark, f"{output}/{name}", *input_paths)

    workspace = Workspace(spark, "reports")
    counts_cache = {}
    try:
        for name in report_names:
            count_fn, inputs, write_fn, options = REPORTS[name]
            path = f"{output}/{name}"
            if count_fn not in counts_cache:
                count_args = {key: job_args[key] for key in inputs}
                counts_cache[count_fn] = workspace.save(
                    count_fn(spark, output=path, **count_args)
                )
            write_fn(
                counts_cache[count_fn], path, **{key: job_args[key] for key in options}
            )
    finally:
        workspace.clear()
