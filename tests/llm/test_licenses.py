"""Test license scanning on synthetic documents."""

import pytest

from linemill.llm.licenses import NOTICES, scan_licenses
from tests.llm.samples import make_df, generate_text
from tests.support import assert_rows


def test_reports_match_labels_and_word_positions(spark):
    cases = [
        (None, 0, [], []),
        ("", 0, [], []),
        ("UNDER\tthe_MIT license!", 4, ["mit"], [0]),
        ("under the mit licenseé, thunder the mit license", 8, [], []),
        ("licensed under the", 3, [], []),
        ("mit license", 2, [], []),
        ("cc cc by nc cc-by-nc", 7, ["cc-by-nc", "cc-by-nc"], [1, 4]),
        (
            "Apache License, Version 20 or Apache License Version 2.0",
            10,
            ["apache-2"],
            [5],
        ),
        ("the GNU General Public License", 5, [], []),
        ("version 3", 2, [], []),
        (
            "GNU General Public License as published by us, either version 3",
            11,
            ["gpl-3"],
            [0],
        ),
        (f"GNU General Public License {generate_text(1, 40)} version 3", 46, [], []),
        (
            f"{generate_text(2, 100_000)} All rights reserved",
            100_003,
            ["all-rights-reserved"],
            [100_000],
        ),
    ]
    rows = [(i or None, *case) for i, case in enumerate(cases)] * 2
    scanned = scan_licenses(make_df(spark, [row[:2] for row in rows]))
    actual = scanned.select("doc_id", "n_words", "matches.label", "matches.word")
    assert_rows(actual, [(doc_id, *expected) for doc_id, _, *expected in rows])


def test_each_notice_matches_only_itself_with_full_score(spark):
    texts = [notice.replace("{", "").replace("}", "") for _, notice in NOTICES]
    scanned = scan_licenses(make_df(spark, list(enumerate(texts))))
    expected = [(doc_id, [label], [1.0]) for doc_id, (label, _) in enumerate(NOTICES)]
    assert_rows(scanned.select("doc_id", "matches.label", "matches.score"), expected)


def test_missing_rare_word_lowers_score_more_than_missing_common_word(spark):
    docs = make_df(
        spark,
        [(1, "x own terms rare"), (2, "common own terms x"), *[(3, "common")] * 9],
    )
    scanned = scan_licenses(docs, [("own", "common {own terms} rare")]).filter(
        "doc_id < 3"
    )
    scores = dict(scanned.selectExpr("doc_id", "matches[0].score").collect())
    assert 1 > scores[1] > scores[2] > 0


def test_rejects_notice_without_required_phrase(spark):
    with pytest.raises(ValueError, match="braces"):
        scan_licenses(make_df(spark, []), [("own", "no braces")])
