"""Test the toxicity classifier on held-out rows. The insults are synthetic."""

import random
import string

import pytest

from linemill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import make_df, generate_text
from tests.support import assert_rows

INSULTS = ["zworg", "xyllbrat", "krzzt"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_comment(seed):
    insult = INSULTS[seed % 3] + "ish" * (seed % 2) if seed % 4 == 0 else ""
    return f"{generate_text(seed, 5 + seed % 40)} {insult} {generate_text(seed + 5000, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = [(i, make_comment(i)) for i in (1, *range(400))] + [
        (None, "zworg"),
        (400, None),
    ]
    labels = [(i, int(i % 4 == 0)) for i in (3, *range(400))] + [
        (None, 1),
        (400, 0),
        (2, None),
    ]
    return fit_toxicity(make_df(spark, docs), make_df(spark, labels, LABELS_SCHEMA))


def test_classifies_held_out_rows(spark, model):
    scored = score_toxicity(
        make_df(spark, [(i, make_comment(i)) for i in range(1000, 1200)]), model
    )
    assert_rows(scored.drop("score"), [(i, int(i % 4 == 0)) for i in range(1000, 1200)])


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(7, 300) * 600
    non_toxic = [
        (None, None),
        (1, ""),
        (2, "é"),
        (2, "é"),
        (3, long_text),
        (4, "zw"),
        (5, "org"),
    ]
    docs = make_df(spark, [*non_toxic, (6, f"{long_text} XYLLBRAT"), (None, "zworg")])
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert_rows(filtered.select("doc_id", "text"), non_toxic)


def test_learns_rare_insult_among_many_stronger_features(spark):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase, k=30_000))
    toxic = [f"{noise} {i}" for i in range(20)] + [
        f"{generate_text(i, 9)} zworg" for i in range(10)
    ]
    texts = list(enumerate(toxic + [generate_text(i, 9) for i in range(100, 200)]))
    labels = [(i, int(i < len(toxic))) for i, _ in texts]
    model = fit_toxicity(make_df(spark, texts), make_df(spark, labels, LABELS_SCHEMA))
    assert len(model.slots) > 60_000
    scored = score_toxicity(
        make_df(spark, [(1, "you zworg"), (2, generate_text(500, 9))]), model
    )
    assert_rows(scored.drop("score"), [(1, 1), (2, 0)])


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, predicted):
    docs = make_df(spark, [(1, "one"), (2, None)])
    scored = score_toxicity(
        docs, fit_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert_rows(scored.drop("score"), [(1, predicted), (2, predicted)])
