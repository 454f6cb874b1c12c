"""Vectorised word splitting, shingling and MinHash signatures for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from quotewright.llm.texts import (
    WHITESPACE,
    lengths_to_bounds,
    to_binary_array,
    concat_ranges,
    to_struct_array,
    to_utf8_buffer,
)

_VISIBLE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
_BASE = 0x9E3779B97F4A7C15


class Words:
    """The whitespace-delimited words in a batch of texts, with case and punctuation preserved.

    `starts` and `ends` are byte offsets into the concatenated texts. `bounds` holds the per-text word offsets.
    """

    def __init__(self, texts: pa.Array):
        data, self.text_bounds = to_utf8_buffer(texts)
        is_word_byte = np.frombuffer(data.tobytes().translate(_VISIBLE), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        word_bytes = np.frombuffer(
            data.tobytes().translate(None, WHITESPACE.encode()), np.uint8
        )
        self._coded = to_binary_array(
            word_bytes, lengths_to_bounds(self.ends - self.starts)
        ).dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._coded.dictionary.to_numpy(False)),
            np.uint64,
        )
        return vocab_hashes[self._coded.indices.to_numpy()]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's start and end word index, and per-text offsets. A short text yields one shingle."""
        return _shingle_spans(self.bounds[:-1], self.counts, size)

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle ids (dictionary-encoded, not hashed) and the per-text offsets."""
        starts, ends, bounds = self.shingles(size)
        word_ids = np.append(self._coded.indices.to_numpy(), np.int32(-1))
        ngrams = np.column_stack(
            [word_ids[np.where(starts + i < ends, starts + i, -1)] for i in range(size)]
        )
        packed = pa.Array.from_buffers(
            pa.binary(4 * size), len(ngrams), [None, pa.py_buffer(ngrams)]
        )
        text_prefixes = np.arange(len(bounds)) << 32
        keys = np.sort(
            np.repeat(text_prefixes[:-1], np.diff(bounds))
            | packed.dictionary_encode().indices.to_numpy()
        )
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return keys.astype(np.int32), np.searchsorted(keys, text_prefixes)


def _shingle_spans(
    starts: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = np.maximum(lengths - size + 1, 1)
    starts = concat_ranges(starts, counts)
    return (
        starts,
        starts + np.repeat(np.minimum(lengths, size), counts),
        lengths_to_bounds(counts),
    )


class RunHasher:
    """A position-independent polynomial rolling hash that hashes any word span in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverses = np.full(
            len(hashes) + 1, pow(_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


@dataclass(frozen=True)
class MinHasher:
    """Compute MinHash signatures of `n_hashes` values, each truncated to its lowest `label_bytes` bytes."""

    shingle_words: int
    n_hashes: int
    label_bytes: int
    min_words: int = 1

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's `signature` and a 128-bit `digest` of its words; both are null below `min_words`."""
        words = Words(texts)
        return self.sign_runs(words.hashes, words.bounds[:-1], words.counts)

    def sign_runs(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Compute the same fields as `sign` for spans of pre-hashed words. Spans may overlap."""
        shingle_starts, shingle_ends, bounds = _shingle_spans(
            starts, lengths, self.shingle_words
        )
        shingle_hashes = (RunHasher(hashes)(shingle_starts, shingle_ends) >> 32).astype(
            np.uint32
        )
        permuted = np.empty_like(shingle_hashes)
        min_hashes = np.empty((self.n_hashes, len(starts)), np.uint32)
        for seed, row in enumerate(min_hashes):
            np.multiply(
                shingle_hashes,
                np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1),
                out=permuted,
            )
            np.minimum.reduceat(permuted, bounds[:-1], out=row)
        truncated_hashes = min_hashes.T.astype(f"<u{self.label_bytes}", order="C")

        digests, signatures = [], []
        for start, end, signature in zip(
            starts.tolist(), (starts + lengths).tolist(), truncated_hashes, strict=True
        ):
            has_min_words = end - start >= self.min_words
            digests.append(
                xxhash.xxh3_128_digest(hashes[start:end]) if has_min_words else None
            )
            signatures.append(signature.tobytes() if has_min_words else None)
        return to_struct_array(
            digest=pa.array(digests, pa.binary()),
            signature=pa.array(signatures, pa.binary()),
        )
