"""Batch encoding and decoding with a byte-level BPE vocabulary from the ``tokenizers`` library."""

import json
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linemill.llm.arrays import search_sorted, lengths_to_offsets, split_by_load
from linemill.llm.texts import Texts

NO_TOKEN = -1

# Each worker caches the tokens of up to this many words of typical length (about 15 MB).
_WORD_CACHE_SIZE = 340_000
_MAX_CACHED_WORD_LENGTH = 32

# Limit the input per call: the tokenizer allocates hundreds of bytes per token, and more per chunk.
_BYTES_PER_CALL = 2**14
_CHUNK_OVERHEAD = 64


def find_word_boundaries(texts: Texts, extra_boundaries: np.ndarray) -> np.ndarray:
    """Return the positions of spaces and newlines that no token can span, plus ``extra_boundaries``.

    The pre-tokenizer regex never merges whitespace with the preceding character unless that is also
    whitespace. In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    data = texts.data
    space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    lead_byte = data[space_idx - 3]
    follows_word = (
        (data[space_idx - 1] > 0x20)
        & (data[space_idx - 2] != 0xC2)
        & ((lead_byte < 0xE1) | (lead_byte > 0xE3))
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[space_idx[follows_word]] = is_boundary[extra_boundaries] = True
    return np.flatnonzero(is_boundary)


class _WordTokenCache:
    """A cache from words to packed token ids, stored in flat arrays sorted by word hash."""

    def __init__(self):
        self._hashes = np.zeros(1, np.uint64)
        self._words = self._tokens = pa.array([b""], pa.large_binary())

    def tokens_of(self, words: pa.Array) -> pa.Array:
        """Return the cached tokens for each word, or null on a cache miss."""
        indices = search_sorted(self._hashes, self._hashed(words))[0]
        is_hit = pc.equal(self._words.take(indices), words)
        return self._tokens.take(pc.if_else(is_hit, indices, None))

    def add(self, words: pa.Array, tokens: pa.Array) -> None:
        """Cache the new words that are within the length limit, until the cache is full."""
        cacheable_idx = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        cacheable_idx = cacheable_idx[: _WORD_CACHE_SIZE - len(self._hashes)]
        if len(cacheable_idx):
            words = words.take(cacheable_idx)
            tokens = tokens.take(cacheable_idx)
            hashes = np.append(self._hashes, self._hashed(words))
            order = np.argsort(hashes, kind="stable")
            self._hashes = hashes[order]
            self._words = pa.concat_arrays([self._words, words]).take(order)
            self._tokens = pa.concat_arrays([self._tokens, tokens]).take(order)

    @staticmethod
    def _hashed(words: pa.Array) -> np.ndarray:
        texts = Texts.of(words)
        return texts.hashes(texts.offsets[:-1], texts.lengths)


@dataclass(frozen=True)
class Vocabulary:
    """Wraps a tokenizer's JSON ``definition``. Each worker builds its lookup tables lazily."""

    definition: str
    _remembered: _WordTokenCache = field(
        default_factory=_WordTokenCache, compare=False, repr=False
    )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a tokenizer, raising ``ValueError`` unless its tokens preserve the input bytes."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        has_plain_pre_tokenizer = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        has_plain_added_tokens = not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and not config.get(
            "normalizer"
        )
        if not (is_byte_level and has_plain_pre_tokenizer and has_plain_added_tokens):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(definition)

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest integer dtype that fits every token id."""
        return np.min_scalar_type(len(self._spellings))

    def encode(self, chunks: list[bytes]) -> np.ndarray:
        """Encode each chunk independently and return the concatenated token ids."""
        ids = [np.empty(0, self.id_type)]
        costs = np.fromiter(map(len, chunks), np.int64) + _CHUNK_OVERHEAD
        for batch in split_by_load(costs, _BYTES_PER_CALL):
            texts = [chunk.decode() for chunk in chunks[batch]]
            encoded = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self.id_type))
        return np.concatenate(ids)

    def encode_chunks(
        self, texts: Texts, chunk_offsets: np.ndarray, chunk_mask: np.ndarray
    ) -> np.ndarray:
        """Like :meth:`encode` for the chunks in ``chunk_mask``, encoding each distinct word once."""
        word_offsets = find_word_boundaries(texts, chunk_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(texts.raw)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words_per_chunk = np.diff(np.searchsorted(word_offsets, chunk_offsets))
        words = words.filter(
            pa.array(np.repeat(chunk_mask, words_per_chunk))
        ).dictionary_encode()

        cached_tokens = self._remembered.tokens_of(words.dictionary)
        cache_misses = words.dictionary.filter(cached_tokens.is_null())
        new_tokens = self.split(
            self.encode(cache_misses.to_pylist()),
            pc.binary_length(cache_misses).to_numpy(),
        )
        new_tokens = pa.array(new_tokens, pa.large_binary())
        self._remembered.add(cache_misses, new_tokens)

        packed_ids = Texts.of(
            pc.replace_with_mask(
                cached_tokens, cached_tokens.is_null(), new_tokens
            ).take(words.indices)
        )
        return packed_ids.data[: packed_ids.offsets[-1]].view(self.id_type)

    def split(self, ids: np.ndarray, byte_lengths: np.ndarray) -> list[bytes]:
        """Split token ids into one packed value per chunk, given each chunk's length in bytes."""
        offsets = (
            np.searchsorted(
                lengths_to_offsets(self._lengths[ids]), lengths_to_offsets(byte_lengths)
            )
            * ids.itemsize
        )
        return Texts(ids.tobytes(), offsets).pieces(offsets[:-1], offsets[1:])

    def lay_out(self, ids: np.ndarray) -> np.ndarray:
        """Map each decoded byte position to the id of the token starting there, or ``NO_TOKEN``."""
        offsets = lengths_to_offsets(self._lengths[ids])
        id_by_position = np.full(offsets[-1], NO_TOKEN, np.int32)
        id_by_position[offsets[:-1]] = ids
        return id_by_position

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value of packed little-endian 32-bit token ids to text."""
        rows = Texts.of(packed_ids)
        ids = np.minimum(
            rows.data[: rows.offsets[-1]].view("<u4"), len(self._spellings) - 1
        )
        token_bytes = Texts.of(self._spellings.take(ids))
        offsets = token_bytes.offsets[rows.offsets // 4]
        texts = [
            raw.decode(errors="replace")
            for raw in token_bytes.pieces(offsets[:-1], offsets[1:])
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> pa.Array:
        """A lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        # Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), 0x100)
        )
        vocab = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        token_bytes = [b""] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            is_added = token_id in added_tokens
            token_bytes[token_id] = (
                token.encode()
                if is_added
                else token.translate(unicode_to_byte).encode("latin-1")
            )
        return pa.array(token_bytes, pa.large_binary())

    @cached_property
    def _lengths(self) -> np.ndarray:
        return pc.binary_length(self._spellings).to_numpy()
