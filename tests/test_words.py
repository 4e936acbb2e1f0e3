"""Tests for word analyses against hand-calculated results."""

from datetime import date

import pytest

from linemill.jobs.titles import count_quarters, merge_quarters
from linemill.operators import words
from tests.support import assert_rows, make_lines_df, list_part_files

TITLES = [
    "The_Art_of_War",
    "War_and_Peace",
    "Art_(disambiguation)",
    "Peace,_War",
    "Zen-Art",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    stop_words_df = spark.createDataFrame(
        [("the",), ("of",), ("Art",), (None,)], "word string"
    )
    return words.Tokenizer(" _,()-", stop_words_df)


def test_word_count(spark, tokenizer):
    expected = {"and": 1, "art": 3, "disambiguation": 1, "peace": 2, "war": 3, "zen": 1}
    assert_rows(
        words.word_count(make_lines_df(spark, TITLES), tokenizer), expected.items()
    )


@pytest.mark.parametrize(
    "counts, n, expected",
    [
        ([9, 4, 1, 1], 3, [4, 14, 1, 9, 11]),
        ([9, 4, 1], 5, [2, 14, 1, 9, 10]),
        (
            [6_000_000_001, 1],
            2,
            [3_000_000_001, 6_000_000_002, 1, 6_000_000_001, 9 * 10**18],
        ),
        ([], 3, []),
    ],
)
def test_statistics_round_down_and_divide_by_n(spark, counts, n, expected):
    counts_df = spark.createDataFrame([(count,) for count in counts], "count long")
    statistics_df = words.top_count_statistics(counts_df, n).drop("position")
    assert_rows(statistics_df, zip(words.STATISTICS, expected))


@pytest.mark.parametrize("limit", [100, 1])
def test_pairs_skip_stop_words_whether_inlined_or_joined(
    spark, tokenizer, monkeypatch, limit
):
    monkeypatch.setattr(words, "MAX_INLINE_STOP_WORDS", limit)
    titles_df = make_lines_df(
        spark, ["Art of War", "art war zen", "zen art", "war", None]
    )
    assert_rows(
        words.word_pairs(titles_df, tokenizer, min_count=2), [("art", "war", 2, 2.0)]
    )


def test_frequent_words_are_found_when_vocabulary_exceeds_sketch_size(spark, tokenizer):
    word_expr = "CASE WHEN id % 50 = 0 THEN 'common' WHEN id % 125 = 1 THEN 'rare' ELSE string(id) END"
    titles_df = spark.range(100_000).selectExpr(f"{word_expr} AS line")
    [(word, estimate, total)] = words.frequent_words(
        titles_df, tokenizer, share=0.02
    ).collect()
    assert (word, total) == ("common", 100_000) and abs(estimate - 2000) <= 500


def test_frequent_words_is_empty_when_input_has_no_tokens(spark, tokenizer):
    assert_rows(
        words.frequent_words(make_lines_df(spark, ["the", None]), tokenizer), []
    )


def test_recounting_quarter_overwrites_only_its_partition(spark, tokenizer, tmp_path):
    def write_quarterly_counts(*titles):
        titles_df = spark.createDataFrame(titles, "file_date date, line string")
        count_quarters(titles_df, tokenizer, str(tmp_path))

    q1_start = date(2023, 1, 1)
    q2_start = date(2023, 4, 1)
    write_quarterly_counts((date(2023, 3, 31), 'a\tb \t "é"'), (q2_start, "a\tb stale"))
    q1_files = list_part_files(tmp_path / f"quarter={q1_start}")
    write_quarterly_counts((date(2023, 6, 30), "a\tb a\tb new"))
    assert list_part_files(tmp_path / f"quarter={q1_start}") == q1_files
    assert_rows(
        merge_quarters(spark, str(tmp_path)),
        [
            ("a\tb", 3, 2, q1_start),
            ("", 1, 1, q1_start),
            ('"é"', 1, 1, q1_start),
            ("new", 1, 1, q2_start),
        ],
    )

    write_quarterly_counts((q2_start, "the of"), (q1_start, "\ufeffalpha"))
    assert_rows(merge_quarters(spark, str(tmp_path)), [("\ufeffalpha", 1, 1, q1_start)])
