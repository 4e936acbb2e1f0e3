"""Test the sharded Kneser-Ney model against a recursive reference, and its quality thresholds."""

import math

import pytest

from linemill.llm import kneser_ney
from linemill.llm.quality import classify_quality, trusted_texts
from tests.llm import brute_force
from tests.llm.samples import make_df, generate_text
from tests.support import assert_rows, get_physical_plan

DOCS_SCHEMA = "doc_id long, text string, lang string"
REFERENCE_TEXTS = [
    None,
    "",
    "a",
    *(generate_text(seed, 40) for seed in range(30)),
    generate_text(1, 40),
]


def train_model(spark, texts, order=5):
    return kneser_ney.train(make_df(spark, [(None, text) for text in texts]), order)


def test_reference_model_probabilities_sum_to_one():
    model = brute_force.KneserNey(REFERENCE_TEXTS, 4)
    for context in (b"an ", b"\xfe\xfe\xfe", b"??a", b"???"):
        total = math.fsum(
            model.probability(context + bytes([byte])) for byte in range(256)
        )
        assert total == pytest.approx(1)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("order", [3, 7])
def test_perplexities_match_reference_model(spark, order):
    texts = [*REFERENCE_TEXTS[:6], "\0%%% ###", generate_text(98, 50) * 7000]
    texts += [generate_text(99 + n_words, n_words) for n_words in range(40)]
    docs = make_df(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)], DOCS_SCHEMA
    )
    scored = kneser_ney.perplexities(
        docs, train_model(spark, REFERENCE_TEXTS, order)
    ).orderBy("doc_id")
    expected = map(brute_force.KneserNey(REFERENCE_TEXTS, order).perplexity, texts)
    assert [row.perplexity for row in scored.collect()] == pytest.approx(
        list(expected), rel=1e-5
    )


def test_texts_are_shuffled_once(spark):
    scored = kneser_ney.perplexities(
        make_df(spark, [(1, "a", "aa")], DOCS_SCHEMA), train_model(spark, ["a"])
    )
    scored.collect()
    assert "ReusedExchange" in get_physical_plan(scored)


@pytest.mark.usefixtures("any_size")
def test_drops_highest_perplexity_rows_per_language_without_splitting_ties(spark):
    # Synthetic, deliberately corrupted text.
    corrupted = [generate_text(200 + n, 30).replace(" ", "#" * n) for n in range(1, 6)]
    rows = [(n, generate_text(100 + n, 30), "aa") for n in range(4)] + [
        (4, corrupted[0], "aa")
    ]
    rows += [(10 + n, text, None) for n, text in enumerate(corrupted)] + [
        (None, None, "")
    ] * 5
    classified = classify_quality(
        make_df(spark, rows, DOCS_SCHEMA),
        train_model(spark, REFERENCE_TEXTS),
        quantile=0.8,
    )
    expected = [(doc_id, lang, doc_id not in (4, 14)) for doc_id, _, lang in rows]
    assert_rows(classified.select("doc_id", "lang", "keep"), expected)


def test_calibrates_quantile_per_language_from_positive_label_rate(spark):
    # Synthetic data: corrupt a third of one language's documents and leave the others clean.
    corrupted_ids = set(range(1000, 2000, 3))
    langs = ["clean"] * 1000 + [None] * 1000 + ["unlabelled"] * 100
    rows = [
        (
            i,
            generate_text(100 + i, 20).replace(
                " ", "###" if i in corrupted_ids else " "
            ),
            lang,
        )
        for i, lang in enumerate(langs)
    ]
    label_rows = [(i, int(i not in corrupted_ids)) for i in range(0, 2000, 2)]
    labels = make_df(
        spark,
        [*label_rows, (1000, 1), (None, 0), (1, None)],
        "doc_id long, quality int",
    )
    classified = classify_quality(
        make_df(spark, rows, DOCS_SCHEMA),
        train_model(spark, REFERENCE_TEXTS),
        labels=labels,
    )
    dropped_ids = {row.doc_id for row in classified.filter("NOT keep").collect()}
    clean, noisy, unlabelled = (
        {i for i in dropped_ids if i // 1000 == n} for n in range(3)
    )
    assert len(clean) <= 20
    assert noisy <= corrupted_ids and len(noisy) >= 0.85 * len(corrupted_ids)
    assert len(unlabelled) == 10


def test_model_is_uniform_without_trusted_text(spark):
    docs = make_df(
        spark, [(1, "a", "aa"), (2, "b", "aa"), (None, "c", "aa")], DOCS_SCHEMA
    )
    labels = make_df(
        spark, [(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int"
    )
    classified = classify_quality(docs, kneser_ney.train(trusted_texts(docs, labels)))
    assert_rows(classified.select("perplexity", "keep"), [(256.0, True)] * 3)
