"""Test that the packed shuffle loses no records and spreads hot keys across tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import desc, xxhash64

from linemill.llm.arrays import mix64
from linemill.llm.parcels import BUCKET_BYTES, FAN_OUT, deal, apply_per_duplicate_hash
from linemill.settings import overridden


def test_spreads_hot_hash_across_buckets_and_drops_only_unique_hashes(spark):
    def make_records(batch):
        keys = batch["key"].to_numpy()
        values = np.select([keys % 3 == 0, keys % 3 == 1], [-1, -2 - keys // 6], keys)
        return pa.table({"hash": mix64(values), "key": keys})

    def summarize_bucket(records, offsets, is_hot):
        sizes = np.diff(offsets)
        assert (sizes[~is_hot] == 2).all()
        return pa.table(
            {"hot": [sizes[is_hot].sum()], "paired": [sizes[~is_hot].sum()]}
        )

    df = spark.range(30_000, numPartitions=3).selectExpr("id AS key", "'' AS text")
    with overridden(spark, {BUCKET_BYTES: 2**14, FAN_OUT: 4}):
        buckets = apply_per_duplicate_hash(
            df, make_records, summarize_bucket, "hot long, paired long", 30_000 * 16
        )
        hot, paired = np.array(buckets.collect()).T
    assert (hot.sum(), paired.sum()) == (10_000, 10_000)
    assert len(hot) == 30 and hot.max() < 500


def test_retried_task_emits_same_shuffle_blocks_regardless_of_row_order(spark):
    def collect_blocks(sort_key):
        df = spark.range(500, numPartitions=2).selectExpr(
            "id AS key", "string(id) AS text"
        )
        df = df.sortWithinPartitions(sort_key)
        blocks = deal(
            df, pa.table, lambda records: (mix64(np.arange(len(records))), records), 7
        )
        return sorted(blocks.collect())

    assert collect_blocks(xxhash64("key")) == collect_blocks(desc("key"))
