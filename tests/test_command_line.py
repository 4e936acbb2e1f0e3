"""End-to-end CLI tests, from input files to exact report text. All input is synthetic."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from linemill import cli
from linemill.jobs import links, loads, titles
from linemill.sources.text import read_lines
from tests.support import (
    assert_rows,
    list_part_files,
    read_report_lines,
    write_text_file,
    make_visit_line,
)

VISITS = [
    ("LAST,FIRST,MID", "VLAST,VFIRST", "ARRIVAL", "APPT"),
    ("DOE,JO,A", "KIM,LEE", "03/01/2010 09:10", "03/01/2010 09:00"),
    ("DOE,JO,A", "KIM,LEE", "3/2/2010 8:30", "3/2/2010 9:00"),
    ("DOE,JO,A", "KIM,LEE", "03/03/2010 09:00", "03/03/2010 09:00"),
    ("ROE,AL,", "KIM,LEE", "03/03/2010 14:00", "03/04/2010 14:00"),
    ("ROE,AL,", "KIM,LEE", "03/06/2010 14:00", "03/05/2010 14:00"),
    ("POE,SAM,B", "RAY,PAT", "", "03/07/2010 12:30"),
    ("POE,SAM,B", "RAY,PAT", "", "03/07/2010 08:00"),
]

FILES = {
    "titles": [
        "The_Art_of_War",
        "War_and_Peace",
        "Art_(disambiguation)",
        "Peace,_War",
        "Zen-Art",
    ],
    "stop_words": ["the", "of"],
    "delimiters": [" _,", "()-"],
    "links": ["1: 2 3 3", "2: 3 0", "3: 2 9", "4: 4", "5: 2", "6:", ""],
    "bad_links": ["1: 2", "2: one"],
    "league": ["0", "1", "2", "3", "4", "7", "3"],
    "posts": """1,1,11,,5,Java 2,11,,1,3, 2,12,,1,0, 1,2,,,1,Java 2,13,,2,0, 1,3,99,,0,Java
                1,4,,,0,Go 1,5,14,,2,C 2,14,,5,1, 2,15,,77,0, 2,16,,77,0, 3,20,,,0,""".split(),
    "visits": [
        make_visit_line(*names, arrival_ts=arrival, appt_ts=appt)
        for *names, arrival, appt in VISITS
    ],
}

REPORTS = {
    "top_words {titles} {out} {stop_words} {delimiters} --n 4": [
        "zen\t1",
        "peace\t2",
        "art\t3",
        "war\t3",
    ],
    "top_word_stats {titles} {out} {stop_words} {delimiters} --n 4": [
        "Mean\t2",
        "Sum\t9",
        "Minimum\t1",
        "Maximum\t3",
        "Variance\t0",
    ],
    "top_linked_pages {links} {out} --n 3": ["9\t1", "2\t3", "3\t3"],
    "popularity_league {links} {out} {league}": [
        "1\t0",
        "0\t1",
        "4\t1",
        "2\t3",
        "3\t3",
    ],
    "tag_answer_stats {posts} {out}": [
        "C \t 1  1.0  |  0  -100.0",
        "Java \t 1  2.0  |  2  0.5",
        " \t 0  -100.0  |  1  2.0",
        "Go \t 0  -100.0  |  1  0.0",
    ],
    "sample_visits {visits} {out} 0": [],
    "hourly_punctuality {visits} {out}": [
        "09\t3, 1, -10.0, 1, 30.0, 13.3",
        "14\t1, 0, 0.0, 1, 1440.0, 1440.0",
    ],
    "visitor_history {visits} {out}": [
        "AL  ROE \t03/04/2010 02:00\t03/05/2010 02:00\t2",
        "FIRST MID LAST \t01/01/3000 12:00\t01/01/1000 12:00\t0",
        "JO A DOE \t03/01/2010 09:00\t03/03/2010 09:00\t3",
        "SAM B POE \t03/07/2010 12:30\t03/07/2010 08:00\t2",
    ],
    "top_meetings {visits} {out} --n 2": [
        "ROE AL ; KIM LEE\t2",
        "DOE JO A; KIM LEE\t3",
    ],
}


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, tmp_path, out, awkward_dir):
    paths = {
        name: write_text_file(tmp_path / name, lines) for name, lines in FILES.items()
    }
    paths |= {"out": out, "tmp": tmp_path, "data": awkward_dir}
    return lambda command: cli.main(
        [arg.format(**paths) for arg in command.split()], spark
    )


@pytest.mark.parametrize("command", REPORTS, ids=lambda command: command.split()[0])
def test_report_overwrites_previous_output_with_single_file(run, out, command):
    out.mkdir()
    write_text_file(out / "part-earlier", ["an earlier report"])
    assert run(command) == 0
    assert read_report_lines(out) == REPORTS[command]
    assert len(list_part_files(out)) == 1
    assert {path.name for path in out.parent.iterdir()} == {*FILES, "out"}


def test_sample_visits_strips_trailing_commas(run, out):
    assert run("sample_visits {visits} {out} 1") == 0
    assert sorted(read_report_lines(out)) == sorted(
        line.rstrip(",") for line in FILES["visits"][1:6]
    )


def test_malformed_line_fails_job_unless_skipped(run, out):
    assert run("orphan_pages {bad_links} {out} --on-malformed skip") == 0
    assert run("orphan_pages {bad_links} {out}") == 1
    assert read_report_lines(out) == ["1"]


def test_report_suite_stops_at_first_failure(run, out):
    command = """title_and_link_reports {out} --titles {titles} --stop-words {stop_words}
                 --delimiters {delimiters} --links {bad_links}"""
    assert run(command) == 1
    assert not out.exists()
    assert run(f"{command} --only word_count orphan_pages top_words") == 1
    assert [path.parent.name for path in out.glob("*/_SUCCESS")] == ["word_count"]


def test_report_suite_opens_each_input_once(run, monkeypatch):
    opened_paths = []
    for module in (titles, links):
        monkeypatch.setattr(
            module,
            "read_lines",
            lambda spark, path: opened_paths.append(path) or read_lines(spark, path),
        )
    command = """title_and_link_reports {out} --titles {titles} --stop-words {stop_words}
                 --delimiters {delimiters} --links {links} --league {league}"""
    assert run(command) == 0
    assert len(opened_paths) == len(set(opened_paths)) == 5


def test_rejects_output_dir_containing_input(run, tmp_path):
    assert run("orphan_pages {links} {tmp}") == 1
    assert (tmp_path / "links").exists()


def test_does_not_overwrite_unrelated_files(run, out, tmp_path):
    out.mkdir()
    write_text_file(out / "notes.txt", ["not a report"])
    assert run("orphan_pages {links} {out}") == 1
    assert run("orphan_pages {links} {league}") == 1
    assert (out / "notes.txt").exists() and (tmp_path / "league").is_file()


def test_query(spark, run, out):
    assert run("query mutual_links {data} {out}") == 0
    assert (
        spark.read.parquet(str(out)).filter("page_a = 310 AND page_b = 311").count()
        == 1
    )


def test_load_from_text(spark, run, out):
    assert run("load links {bad_links} {out} --text --strict") == 1
    assert run("load named_links {bad_links} {out} --text --strict") == 0
    assert_rows(loads.read_loaded(spark, str(out)), [("1", ["2"]), ("2", ["one"])])


def test_merge_and_export(spark, run, out):
    assert run("merge links {data}/link_lines.parquet {tmp}/store") == 0
    assert run("export {tmp}/store links {out}") == 0
    assert_rows(
        spark.read.parquet(str(out)).filter("page = 311").select("links"),
        [([310, 200],)],
    )


def test_quarterly_counts(spark, run, out):
    assert (
        run(
            "count_quarters {data}/title_lines.parquet {tmp}/q {stop_words} {delimiters}"
        )
        == 0
    )
    assert run("merge_quarters {tmp}/q {out}") == 0
    assert_rows(
        spark.read.parquet(str(out)).filter("word = 'hot'").select("quarters"), [(3,)]
    )


def test_pagerank_conserves_total_rank_on_pruned_graph(spark, run, out):
    assert run("prune_dead_ends {links} {tmp}/pruned") == 0
    assert run("pagerank {tmp}/pruned {tmp}/run") == 0
    assert run("pagerank_summary {tmp}/run {out}") == 0
    assert_rows(
        spark.read.parquet(str(out)).select("round", "total_rank"), [(0, 1.0), (1, 1.0)]
    )


def test_stream(spark, run, out):
    assert run("stream popularity_league {data}/link_lines.* {tmp}/job") == 1
    assert (
        run("stream popularity_league {data}/link_lines.* {tmp}/job --league {league}")
        == 0
    )
    assert run("export {tmp}/job/tables result {out}") == 0
    assert spark.read.parquet(str(out)).orderBy("rank").tail(1)[0].page == 7


def test_saved_model_scores_new_data(spark, run, out, empty_dir):
    assert run(f"fit no_shows {empty_dir}/visit_lines.parquet {{tmp}}/model") == 0
    assert run("score no_shows {data}/visit_lines.parquet {tmp}/model {out}") == 0
    assert_rows(spark.read.parquet(str(out)).select("probability").distinct(), [(0.5,)])


def test_process_exit_code_reflects_job_status(tmp_path):
    command = [
        sys.executable,
        "-m",
        "linemill",
        "orphan_pages",
        tmp_path / "no",
        tmp_path / "out",
    ]
    env = {**os.environ, "PYTHONPATH": str(Path(cli.__file__).parents[1])}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=300
    )
    assert result.returncode == 1 and b"orphan_pages failed" in result.stderr
