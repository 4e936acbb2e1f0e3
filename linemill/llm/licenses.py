"""Licence notice detection using a positional index of rare words.

A template is the standard wording of a notice, with some phrases marked as mandatory. For each such
phrase, the index stores the words with the highest inverse document frequency (IDF) and their
offsets in the phrase. Each occurrence of one of those words in a document votes for a start
position. Where all of a phrase's rare words agree, the full phrase is verified.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linemill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_member_indices,
    expand_ranges,
    segment_sums,
)
from linemill.llm.tasks import map_texts, broadcast_object
from linemill.llm.texts import ASCII_NON_ALPHANUMERIC, Texts, Words

# Licence labels and the standard wording of their notices. Mandatory phrases are in braces.
NOTICES = (
    ("mit", "This software is released {under the MIT License}."),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy",
    ),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    ("apache-2", "Licensed under the {Apache License, Version 2}.0"),
    ("apache-2", "{SPDX-License-Identifier: Apache-2}.0"),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification",
    ),
    (
        "isc",
        "{Permission to use, copy, modify, and/or distribute} this software for any purpose",
    ),
    ("mpl-2", "subject to the terms of the {Mozilla Public License, v. 2}.0"),
    ("gpl-2", "under the terms of the {GNU General Public License}, {version 2}"),
    ("gpl-3", "under the terms of the {GNU General Public License}, {version 3}"),
    ("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    ("agpl", "under the terms of the {GNU Affero General Public License}"),
    ("cc-by", "Licensed under {CC BY 4}.0"),
    ("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    ("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    ("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    (
        "cc-by-nc",
        "licensed under a {Creative Commons Attribution-NonCommercial} 4.0 License",
    ),
    ("cc0", "dedicated to the public domain under {CC0 1.0} Universal"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the public domain.",
    ),
    ("all-rights-reserved", "{All rights reserved}."),
)

RARE_WORDS_PER_PHRASE = 2

# Later mandatory phrases must follow the first, at most this many words past their expected start.
SLACK_WORDS = 16

_MATCH_SCHEMA = pa.schema(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "word": pa.int64(),
        "score": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES
) -> DataFrame:
    """Return ``doc_id, n_words`` and ordered ``matches`` of ``label, phrase, word, score`` per row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    notice matches at the zero-based position ``word`` where its first mandatory ``phrase`` starts,
    provided its other mandatory phrases follow. ``score`` is the fraction of the notice's words
    found at their expected positions, weighted by IDF over all of ``docs``. A null or empty text
    has no words and no matches.
    """
    templates = [_Template.of(label, notice) for label, notice in notices]
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    vocabulary = np.unique(np.concatenate([template.words for template in templates]))
    index = broadcast_object(
        docs.sparkSession,
        _PhraseIndex(templates, vocabulary, _compute_idf(texts, vocabulary)),
    )
    return map_texts(
        texts,
        lambda batch: index.value.scan(batch),
        "doc_id long, n_words long, "
        "matches array<struct<label: string, phrase: string, word: long, score: double>>",
    )


def _words(texts: pa.Array) -> Words:
    return Words.of(Texts.of(texts), ASCII_NON_ALPHANUMERIC)


@dataclass(frozen=True)
class _Template:
    """A parsed notice: word hashes, mandatory phrase ranges, and the text of the first phrase."""

    label: str
    words: np.ndarray
    phrases: list[range]
    lead: str

    @classmethod
    def of(cls, label: str, notice: str) -> "_Template":
        parts = Texts.of(pa.array(re.split("[{}]", notice)))
        words = Words.of(parts, ASCII_NON_ALPHANUMERIC)
        phrases = list(map(range, words.offsets[1:-1:2], words.offsets[2::2]))
        if not phrases or not all(phrases):
            raise ValueError(f"the notice for {label} needs mandatory words in braces")
        first_phrase = b" ".join(
            parts.pieces(words.starts[phrases[0]], words.ends[phrases[0]])
        )
        return cls(label, words.hashes, phrases, first_phrase.lower().decode())


def _compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each word in the sorted vocabulary."""
    vocab_size = len(vocabulary)

    def count_documents(batch):
        words = _words(batch["text"])
        positions = find_member_indices(words.hashes, vocabulary)
        row_ids = np.searchsorted(words.offsets, positions, "right")
        word_ids = (
            np.unique(
                row_ids * vocab_size
                + np.searchsorted(vocabulary, words.hashes[positions])
            )
            % vocab_size
        )
        # The extra final entry holds the total document count.
        doc_counts = np.append(np.bincount(word_ids, minlength=vocab_size), len(batch))
        return pa.table({"word": np.arange(vocab_size + 1), "documents": doc_counts})

    totals = (
        map_texts(texts, count_documents, "word long, documents long")
        .groupBy("word")
        .sum("documents")
    )
    doc_counts = np.zeros(vocab_size + 1)
    for word_id, total in totals.collect():
        doc_counts[word_id] = total
    return np.log((doc_counts[-1] + 2) / (doc_counts[:-1] + 1))


class _PhraseIndex:
    """Positional index from each rare word to the phrases containing it and its offset in each."""

    def __init__(
        self, templates: list[_Template], vocabulary: np.ndarray, idf: np.ndarray
    ):
        self._templates = templates
        self._weights = [
            idf[np.searchsorted(vocabulary, template.words)] for template in templates
        ]
        phrases, postings = [], []
        for template, weights in zip(templates, self._weights):
            for phrase in template.phrases:
                rare_offsets = np.argsort(-weights[phrase], kind="stable")[
                    :RARE_WORDS_PER_PHRASE
                ]
                postings += [
                    (template.words[phrase[i]], len(phrases), i) for i in rare_offsets
                ]
                phrases.append(template.words[phrase])
        self._rare_words, self._phrase, self._place = map(
            np.array, zip(*sorted(postings))
        )
        self._quorum = np.bincount(self._phrase)
        self._phrase_words = np.concatenate(phrases)
        self._phrase_offsets = lengths_to_offsets(list(map(len, phrases)))

    def scan(self, batch: pa.RecordBatch) -> pa.Table:
        """Return the licence matches for each text in a batch."""
        words = _words(batch["text"])
        phrase_ids, starts = self._verified(words, *self._candidates(words))
        starts_by_phrase = iter(
            np.split(starts, np.searchsorted(phrase_ids, range(1, len(self._quorum))))
        )
        match_tables = [_MATCH_SCHEMA.empty_table()]
        for template, weights in zip(self._templates, self._weights):
            phrase_starts = [next(starts_by_phrase) for _ in template.phrases]
            if all(map(len, phrase_starts)):
                match_tables.append(
                    _score_template_matches(words, template, weights, phrase_starts)
                )

        matches = pa.concat_tables(match_tables).sort_by("word").combine_chunks()
        positions = matches["word"].to_numpy()
        match_offsets = np.searchsorted(positions, words.offsets)
        matches = matches.set_column(
            2,
            "word",
            [positions - words.offsets[offsets_to_segment_ids(match_offsets)]],
        )
        structs = matches.to_struct_array().combine_chunks()
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "matches": pa.ListArray.from_arrays(
                    match_offsets.astype(np.int32), structs
                ),
            }
        )

    def _candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase IDs and start positions where all of a phrase's rare words match."""
        positions = find_member_indices(words.hashes, self._rare_words)
        posting_starts = np.searchsorted(self._rare_words, words.hashes[positions])
        counts = (
            np.searchsorted(self._rare_words, words.hashes[positions], "right")
            - posting_starts
        )
        posting_indices = expand_ranges(posting_starts, counts)
        starts = np.repeat(positions, counts) - self._place[posting_indices]
        candidate_keys = (self._phrase[posting_indices] << 32 | starts)[starts >= 0]
        candidate_keys, vote_counts = np.unique(candidate_keys, return_counts=True)
        return np.divmod(
            candidate_keys[vote_counts == self._quorum[candidate_keys >> 32]], 2**32
        )

    def _verified(
        self, words: Words, phrase_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the candidates where the full phrase matches within a single text."""
        lengths = np.diff(self._phrase_offsets)[phrase_ids]
        in_bounds = (
            starts + lengths
            <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
        )
        phrase_ids = phrase_ids[in_bounds]
        starts = starts[in_bounds]
        lengths = lengths[in_bounds]
        expected = self._phrase_words[
            expand_ranges(self._phrase_offsets[phrase_ids], lengths)
        ]
        mismatches = segment_sums(
            words.hashes[expand_ranges(starts, lengths)] != expected,
            lengths_to_offsets(lengths),
        )
        return phrase_ids[mismatches == 0], starts[mismatches == 0]


def _score_template_matches(
    words: Words,
    template: _Template,
    weights: np.ndarray,
    phrase_starts: list[np.ndarray],
) -> pa.Table:
    """Score each occurrence of a template's first phrase that is followed by its other phrases."""
    first_phrase = template.phrases[0]
    starts = phrase_starts[0]
    for phrase, other_starts in zip(template.phrases[1:], phrase_starts[1:]):
        text_end = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        max_start = np.minimum(
            starts + phrase.start - first_phrase.start + SLACK_WORDS, text_end - 1
        )
        starts = starts[
            np.searchsorted(other_starts, max_start, "right")
            > np.searchsorted(other_starts, starts + len(first_phrase))
        ]
    row_ids = np.searchsorted(words.offsets, starts, "right")[:, None]
    positions = starts[:, None] - first_phrase.start + np.arange(len(weights))
    in_bounds = (positions >= words.offsets[row_ids - 1]) & (
        positions < words.offsets[row_ids]
    )
    is_match = in_bounds & (words.hashes.take(positions, mode="clip") == template.words)
    score = (is_match * weights).sum(axis=1) / weights.sum()
    fields = [
        [template.label] * len(starts),
        [template.lead] * len(starts),
        starts,
        np.minimum(score, 1),
    ]
    return pa.table(fields, schema=_MATCH_SCHEMA)
