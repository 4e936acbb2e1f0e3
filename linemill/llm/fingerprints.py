"""Homomorphic fingerprints of a text's multiset of paragraphs, using only Spark SQL functions.

Each paragraph (a non-empty line) is hashed to a vector of small signed integers. A fingerprint is
the hex-encoded sum of those vectors modulo 2**32 (after Bellare and Micciancio, 1997). It is
independent of paragraph order and can be updated incrementally: inserting or deleting a paragraph
does not require the rest of the text. Since the vectors are zero-centred and their sums rarely
overflow, the cosine similarity of two fingerprints also estimates the texts' paragraph overlap.

The hashes are not cryptographic: they detect accidental changes, not deliberate tampering.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    conv,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    shiftright,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

LANES = 64

_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS

# Each paragraph adds an odd value of magnitude below 2**12, so half a million fit without overflow.
_PARAGRAPH_BITS = 12


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text's :func:`fingerprint` for each row, without a shuffle."""
    return docs.select("doc_id", fingerprint(col("text")).alias("fingerprint"))


def fingerprint(text: Column) -> Column:
    """Compute a 512-digit hex fingerprint of the text's multiset of paragraphs.

    Texts without paragraphs, including null and empty texts, have an all-zero fingerprint.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(
        paragraphs,
        lambda line: struct(
            xxhash64(line).alias("low"), xxhash64(lit(1), line).alias("high")
        ),
    )

    def sum_lane(hashes: Column, lane: Column) -> Column:
        def add_digest(acc: Column, digest: Column) -> Column:
            lane_hash = xxhash64(lane, digest["low"], digest["high"])
            return acc + shiftright(lane_hash, 63 - _PARAGRAPH_BITS).bitwiseOR(1)

        return aggregate(hashes, lit(0).cast("long"), add_digest)

    return _bind_once(
        digests,
        lambda hashes: _encode_lanes(_map_lanes(lambda lane: sum_lane(hashes, lane))),
    )


def insert_paragraphs(old_fingerprint: Column, text: Column) -> Column:
    """Add the paragraphs of ``text`` to a fingerprint. A null fingerprint stays null."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(old_fingerprint),
            _decode_lanes(fingerprint(text)),
            lambda a, b: a + b,
        )
    )


def delete_paragraphs(old_fingerprint: Column, text: Column) -> Column:
    """Remove the paragraphs of ``text`` from a fingerprint. A null fingerprint stays null."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(old_fingerprint),
            _decode_lanes(fingerprint(text)),
            lambda a, b: a - b,
        )
    )


def likeness(first: Column, second: Column) -> Column:
    """Return the cosine similarity of two fingerprints, clipped to [0, 1], or 1 if they are equal.

    This estimates the cosine similarity of the texts' paragraph counts, with a standard error of at
    most 1/8. A text without paragraphs scores 0 against any text that has some. The result is null
    if either fingerprint is null.
    """

    def cosine_similarity(pairs: Column) -> Column:
        def dot(left: str, right: str) -> Column:
            return aggregate(
                pairs, lit(0.0), lambda acc, pair: acc + pair[left] * pair[right]
            )

        return try_divide(dot("a", "b"), sqrt(dot("a", "a") * dot("b", "b")))

    pairs = arrays_zip(_decode_lanes(first), _decode_lanes(second)).cast(
        "array<struct<a: double, b: double>>"
    )
    clipped = least(greatest(_bind_once(pairs, cosine_similarity), lit(0.0)), lit(1.0))
    return when(first == second, 1.0).when(first != second, clipped)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _map_lanes(func: Callable[[Column], Column]) -> Column:
    return transform(sequence(lit(0), lit(LANES - 1)), func)


def _encode_lanes(lanes: Column) -> Column:
    # Adding the modulus zero-pads each lane behind a leading 1, which is then stripped.
    padded = transform(lanes, lambda lane: F.hex(pmod(lane, lit(_MODULUS)) + _MODULUS))
    digits = transform(padded, lambda lane: lane.substr(2, _LANE_DIGITS))
    return lower(array_join(digits, ""))


def _decode_lanes(encoded: Column) -> Column:
    """Decode a hex fingerprint into an array of signed lane values."""
    width = _LANE_DIGITS // 2

    def decode_lane(packed: Column, lane: Column) -> Column:
        value = conv(F.hex(packed.substr(lane * width + 1, lit(width))), 16, 10).cast(
            "long"
        )
        return (value + _MODULUS // 2) % _MODULUS - _MODULUS // 2

    lanes = _bind_once(
        unhex(encoded),
        lambda packed: _map_lanes(lambda lane: decode_lane(packed, lane)),
    )
    return when(encoded.isNotNull(), lanes)
