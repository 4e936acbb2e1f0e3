"""Visit sampling. Only visits with valid arrival and appointment timestamps are eligible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    least,
    lit,
    md5,
    substring,
    xxhash64,
)

from linemill.functions.strings import without_trailing_commas
from linemill.operators.ranking import top_per_group
from linemill.operators.visits.selection import filter_attended
from linemill.sources.visits import parse_visits


def sample_lines(
    lines: DataFrame, fraction: float, seed: int | None = None
) -> DataFrame:
    """Sample each eligible raw line with probability ``fraction`` and strip its trailing commas.

    Sampling runs first, so only the sampled lines are parsed.
    """
    sampled = lines.sample(fraction=min(max(float(fraction), 0.0), 1.0), seed=seed)
    eligible = filter_attended(parse_visits(sampled), *lines.columns).select(
        *lines.columns
    )
    return eligible.withColumn("line", without_trailing_commas("line"))


def sample_by_visitor(visits: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample visitors by the MD5 hash of ``seed:visitor`` and return all their eligible visits.

    The sample is reproducible in any system, and a larger fraction yields a superset.
    """
    digest = md5(concat(lit(f"{seed}:"), "visitor"))
    is_sampled = conv(substring(digest, 1, 8), 16, 10).cast("bigint") < fraction * 2**32
    return filter_attended(
        visits.filter(is_sampled), "line_id", "visitor", "line"
    ).select("line_id", "visitor", without_trailing_commas("line").alias("line"))


def sample_per_visitee(visits: DataFrame, size: int, seed: int) -> DataFrame:
    """Take a stratified random sample of up to ``size`` eligible visits per visitee.

    The sampling weights sum to each visitee's eligible visit count.
    """
    # The sample and the totals reuse this two-column shuffle instead of each parsing the log.
    eligible = (
        filter_attended(visits, "line_id", "visitee")
        .drop("minutes_early")
        .repartition("line_id")
    )
    sampled = top_per_group(
        eligible, ["visitee"], [xxhash64(lit(seed), "line_id"), "line_id"], size
    )
    weight = col("count") / least("count", lit(size))
    totals = eligible.groupBy("visitee").count()
    return sampled.join(totals, "visitee").select(
        "line_id", "visitee", weight.alias("weight")
    )
