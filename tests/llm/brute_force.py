"""Brute-force references for the corpus operators, over lists of ``(doc_id, text)``."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def split_words(text):
    return (text or "").encode().lower().split()


def extract_shingles(words, size=5):
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def similar_documents(docs, size=5, threshold_pct=75):
    shingles = [set(extract_shingles(split_words(text), size)) for _, text in docs]
    labels, degrees = list(range(len(docs))), Counter()
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                degrees.update((a, b))
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    clusters = defaultdict(list)
    for (doc_id, _), label in zip(docs, labels):
        clusters[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingles[i]), min(clusters[labels[i]], default=None), degrees[i])
        for i, (doc_id, _) in enumerate(docs)
    ]


def remove_repeats(docs, length=200):
    contents = [(text or "").encode() for _, text in docs]
    counts = Counter(
        raw[i : i + length] for raw in contents for i in range(len(raw) - length + 1)
    )
    results = []
    for (doc_id, _), raw in zip(docs, contents):
        duplicate_mask = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if counts[raw[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduplicated = bytes(
            byte for byte, masked in zip(raw, duplicate_mask) if not masked
        )
        results.append((doc_id, len(raw), spans, deduplicated))
    return results


def extract_passages(text, length=50):
    words = split_words(text)
    return [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]


def compact_windows(values, width, left=0, right=None):
    """Return ``(left, position, right)`` for Cartesian tree nodes of at least ``width`` tokens."""
    right = len(values) - 1 if right is None else right
    if right - left + 1 < width:
        return []
    root = min(range(left, right + 1), key=values.__getitem__)
    left_windows = compact_windows(values, width, left, root - 1)
    return [
        *left_windows,
        (left, root, right),
        *compact_windows(values, width, root + 1, right),
    ]


def top_k(embeddings, is_query, k=10):
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in embeddings
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for i, (query_id, query) in enumerate(quantized):
        if is_query(query_id):
            candidates = quantized[:i] + quantized[i + 1 :]
            scores = (
                (sum(a * b for a, b in zip(query, v)), vec_id)
                for vec_id, v in candidates
            )
            top = sorted(
                (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
                for score, vec_id in scores
            )[:k]
            results += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top, 1)
            ]
    return results


class KneserNey:
    """Textbook recursive modified Kneser-Ney smoothing over byte n-grams."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            count_freqs, estimates = Counter(counts.values()), [0]
            if all(count_freqs[count] for count in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = [
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[n] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xfe" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        counts = self.following.get(ngram[:-1])
        discount = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngrams = Counter(self.grams(text))
        bits = sum(
            -math.log2(self.probability(ngram)) * count
            for ngram, count in ngrams.items()
        )
        return 2 ** (bits / ngrams.total())


def find_near_duplicate_words(text, earlier_texts):
    """Return word positions in passages of 50+ words with similarity >= 0.75 to an earlier one."""
    shingles = extract_shingles(split_words(text))
    positions = set()
    for other in (extract_shingles(split_words(earlier)) for earlier in earlier_texts):
        if set(shingles).isdisjoint(other):
            continue
        for offset in range(-len(shingles), len(other)):
            aligned = range(max(0, -offset), min(len(shingles), len(other) - offset))
            matches = [i for i in aligned if shingles[i] == other[i + offset]]
            for match_index, first in enumerate(matches):
                for overlap, last in enumerate(matches[match_index:], 1):
                    length = last - first + 1
                    if length >= 46 and overlap / (2 * length - overlap) >= 0.75:
                        positions.update(range(first, last + 5))
    return positions
