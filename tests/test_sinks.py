"""Tests for report writers, temporary tables and the table store."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, input_file_name, lit, spark_partition_id

from linemill.plans import reports
from linemill.settings import overridden
from linemill.sinks import buckets, store
from linemill.sinks.outputs import write_lines, write_report
from linemill.sinks.store import Store, Update
from linemill.sinks.workspace import Workspace, get_checkpoint_dir
from linemill.sources.text import read_lines, read_ordered_report
from tests import awkward
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    get_physical_plan,
    make_lines_df,
    list_part_files,
    read_report_lines,
)


@pytest.mark.parametrize("order", [[], ["id"]])
def test_large_report_is_written_to_single_file(spark, tmp_path, order):
    write_report(spark.range(5_000_001), lit(""), str(tmp_path), order)
    assert [part.stat().st_size for part in list_part_files(tmp_path)] == [5_000_001]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_report_positions_are_contiguous_across_requested_part_files(
    spark, tmp_path, settings
):
    with overridden(spark, settings):
        write_report(spark.range(100), col("id"), str(tmp_path), [desc("id")], parts=3)
        expected = [(str(100 - position), position) for position in range(1, 101)]
        assert_rows(read_ordered_report(spark, str(tmp_path)), expected)
    assert len(list_part_files(tmp_path)) == 3
    assert read_report_lines(tmp_path) == [line for line, _ in expected]


def test_top_reports_preserve_leading_byte_order_mark(spark, tmp_path):
    file_date, word = date(2023, 1, 1), "\ufeffalpha"
    tables = {
        "title_lines": [("1", file_date, word)],
        "visit_lines": [(1, file_date, "front", word)],
    }
    data_dir = awkward.write_data_folder(tmp_path, tables)
    assert_rows(reports.top_words(spark, data_dir), [(word, 1, 1)])
    assert_rows(reports.top_meetings(spark, data_dir), [(f"{word}  ;  ", 1, 1)])
    reports_df = reports.title_and_link_reports(spark, data_dir).filter(
        "report != 'top_word_stats'"
    )
    assert_rows(reports_df.select("line"), [(f"{word}\t1",)] * 2)


def test_line_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = [chr(0xFEFF) + "first", chr(0xFEFF) + "second"]
    write_lines(make_lines_df(spark, lines).coalesce(1), col("line"), str(tmp_path))
    assert [row.line for row in read_lines(spark, str(tmp_path)).collect()] == lines


def test_checkpoint_dir_is_required_on_cluster():
    def make_stub_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_stub_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session({}))


def test_workspace_deletes_only_its_own_tables(spark, tmp_path):
    workspace = Workspace(spark, "test")
    other_workspace = Workspace(spark, "test")
    owned_df = workspace.save(spark.range(3))
    other_df = other_workspace.save(spark.range(3))
    owned_file = Path(owned_df.inputFiles()[0].removeprefix("file://"))
    assert owned_file.exists()
    workspace.discard(owned_df, other_df)
    assert not owned_file.exists() and other_df.count() == 3
    with pytest.raises(ValueError):
        workspace.release(str(tmp_path))
    assert tmp_path.exists()


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("compact_at", [8, 3])
def test_upsert_keeps_latest_row_per_key(spark, tmp_path, monkeypatch, compact_at):
    monkeypatch.setattr(store, "COMPACT_AT", compact_at)
    batches = [
        [("a", 1), ("b", 1), ("c", 1)],
        [("a", -1), ("b", None)],
        [("c", -1)],
        [("a", 4)],
    ]
    for rows in batches:
        update = Update(spark, str(tmp_path))
        update.upsert(
            "t", make_key_value_df(spark, *rows), ["key"], delete=col("value") < 0
        )
        update.commit()
    tables = Store(spark, str(tmp_path))
    assert_rows(tables.read("t"), [("a", 4), ("b", None)])
    assert_rows(
        tables.read_matching(
            "t", make_key_value_df(spark, ("a", 0), ("c", 0)), ["key"]
        ),
        [("a", 4)],
    )
    assert len(tables.superseded()) == (3 if compact_at == 3 else 0)


def test_small_deltas_are_compacted_without_rewriting_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AT", 3)
    update = Update(spark, str(tmp_path))
    base_files = update.upsert("t", spark.range(50_000), ["id"]).inputFiles()
    for deleted_id in (1, 2):
        update.upsert(
            "t", spark.range(deleted_id, deleted_id + 1), ["id"], delete=lit(True)
        )
    assert set(base_files) < set(update.read("t").inputFiles())
    assert_rows(update.read("t").filter("id < 4"), [(0,), (3,)])


@pytest.mark.usefixtures("as_if_large")
def test_lookup_prunes_buckets_and_shuffles_only_lookup_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "BUCKET_BYTES", 10_000)
    update = Update(spark, str(tmp_path))
    stored_df = update.upsert(
        "t", spark.range(10_000).withColumn("value", -col("id")), ["id"]
    )
    [(matching_file,)] = stored_df.filter("id = 7").select(input_file_name()).collect()
    other_files = set(stored_df.inputFiles()) - {matching_file}
    assert len(other_files) > 3
    for file in other_files:
        # Corrupt the file so the test fails if the lookup reads it.
        Path(file.removeprefix("file://")).write_bytes(b"damaged")

    matched_df = update.read_matching("t", spark.range(7, 8), ["id"])
    assert_rows(matched_df, [(7, -7)])
    final_plan = get_physical_plan(matched_df).partition("== Initial Plan ==")[0]
    assert "Exchange" not in re.search(r"Join.*?FileScan", final_plan, re.DOTALL)[0]


def test_lookup_reads_small_directories_in_one_scan_and_returns_latest_rows(
    spark, tmp_path
):
    update = Update(spark, str(tmp_path / "a store"))
    for rows in [
        [("a", 1), ("b", 1), ("c", 1), (None, 1)],
        [("a", 2), ("b", -1)],
        [("a", 3)],
    ]:
        update.upsert(
            "t", make_key_value_df(spark, *rows), ["key"], delete=col("value") < 0
        )
    matched_df = update.read_matching(
        "t", make_key_value_df(spark, *zip([*"aabc", None], range(5))), ["key"]
    )
    assert get_physical_plan(matched_df).count("FileScan") == 1
    assert_rows(matched_df, [("a", 3), ("c", 1)])


def test_append_only_table_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AT", 3)
    for row_id in range(6):
        update = Update(spark, str(tmp_path))
        update.append("log", spark.range(row_id, row_id + 1))
        update.commit()
    log_df = Store(spark, str(tmp_path)).read("log")
    assert_rows(log_df, zip(range(6)))
    assert len({Path(file).parent for file in log_df.inputFiles()}) < 3


def test_commit_is_atomic(spark, tmp_path):
    stale_update = Update(spark, str(tmp_path))
    committed_update = Update(spark, str(tmp_path))
    stale_update.append("log", make_key_value_df(spark, ("lost", 1)))
    committed_update.append("log", make_key_value_df(spark, ("kept", 1)))
    committed_update.replace("total", make_key_value_df(spark, ("all", 1)))
    assert "log" not in Store(spark, str(tmp_path))

    committed_update.commit("feed", 3)
    with pytest.raises(FileExistsError):
        stale_update.commit()
    reopened = Update(spark, str(tmp_path))
    assert_rows(
        reopened.read("log").union(reopened.read("total")), [("kept", 1), ("all", 1)]
    )
    assert reopened.is_applied("feed", 3) and not reopened.is_applied("feed", 4)


def test_bucket_count_scales_with_total_size_across_partitions(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(store, "BUCKET_BYTES", 2**15)
    lines_df = spark.range(4000).selectExpr(
        "sha2(string(id), 256) AS line", "int(id % 8) AS month"
    )
    update = Update(spark, str(tmp_path))
    update.append("lines", lines_df, by=["line"], within=["month"])
    matched_df = update.read_matching("lines", lines_df, ["line"])
    partition_sizes = [
        row["count"]
        for row in matched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


def test_large_lookup_parallelism_is_not_limited_by_bucket_count(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(buckets, "LOOKUPS_PER_TASK", 500, raising=False)
    update = Update(spark, str(tmp_path))
    update.append("numbers", spark.range(400), by=["id"])
    matched_df = update.read_matching("numbers", spark.range(4000), ["id"])
    partition_sizes = [
        row["count"]
        for row in matched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100
