"""Test BPE encoding with chunk reuse against tokenizing each text in full."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linemill.llm import bpe
from linemill.llm.texts import Texts
from tests.llm.samples import make_edge_case_documents, make_df, generate_text
from tests.support import assert_rows

# Fragments that exercise edge cases in pre-tokenization.
EDGE_CASE_FRAGMENTS = [
    *"ab1'.\t\r\u0085  　é語🙂",
    " ",
    "  ",
    "\n",
    "'ll",
    "<|endoftext|>",
    " the",
]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.usefixtures("any_size")
def test_encoding_matches_tokenizer_and_round_trips(spark):
    noise = "".join(random.Random(1).choices(EDGE_CASE_FRAGMENTS, k=40_000))
    texts = [
        noise,
        noise[7_000:9_000],
        " " * 5000,
        "ab" * 4000 + generate_text(1, 900).replace(" ", ""),
    ]
    docs = make_edge_case_documents() + list(enumerate(texts, 1000))
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    expected = [
        (
            doc_id,
            packed(tokenizer.encode(text or "", add_special_tokens=False).ids),
            text or "",
        )
        for doc_id, text in docs
    ]
    encoded = bpe.encode_documents(
        make_df(spark, docs), bpe.default_tokenizer(), round_trip=True
    )
    assert_rows(encoded, expected)


def test_decoding_arbitrary_ids_matches_tokenizer(spark):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    rng = random.Random(1)
    id_lists = [
        [],
        [50256, 99_999, 64],
        *(rng.choices(range(400), k=30) for _ in range(50)),
    ]
    rows = [(None, None), *enumerate(map(packed, id_lists))]
    texts = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    encoded = make_df(spark, rows, "doc_id long, ids binary")
    decoded = bpe.decode_documents(encoded, bpe.default_tokenizer())
    assert_rows(decoded, [(None, ""), *enumerate(texts)])


def test_chunk_boundaries_are_stable_when_content_shifts():
    def get_chunks(*texts):
        batch = Texts.of(pa.array(texts))
        bounds = bpe.chunk_bounds(batch)
        return set(batch.pieces(bounds[:-1], bounds[1:]))

    text = generate_text(1, 3000)
    assert len(get_chunks(text)) > 20
    assert get_chunks(text) <= get_chunks("another document", text)
    assert len(get_chunks(text) - get_chunks(f"a new beginning {text}")) == 1


def test_rejects_lossy_tokenizer(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_documents(make_df(spark, []), tokenizer_path)
