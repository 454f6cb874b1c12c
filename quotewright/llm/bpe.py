"""Byte-level BPE encoding and decoding from a file of merge ranks.

The distinct pre-tokens of a batch of texts share one linked list of symbols and one priority queue,
with a bucket of list positions per merge rank. A hierarchical bitmap locates the lowest non-empty
bucket, which is merged in one step. Pre-tokens are never scanned for their best pair, so a
million-byte pre-token costs no more per byte than a short word.
"""

import base64
import os
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.llm.pretokens import character_classes, split_texts
from quotewright.llm.texts import (
    lengths_to_bounds,
    to_binary_array,
    to_list_array,
    to_struct_array,
    make_text_udf,
    to_utf8_buffer,
)

SLICE_BYTES = 6 << 20

_NONE = -1


class RankQueue:
    """A bucket queue of positions keyed by rank. Each bitmap level has one bit per 64-bit word of the level below."""

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels = [[0] * -(-num_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        bucket = self._buckets[rank]
        bucket.append(positions)
        if len(bucket) == 1:
            for level in self._levels:
                rank, bit = divmod(rank, 64)
                level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, using one find-first-set per bitmap level."""
        rank = 0
        for level in reversed(self._levels):
            rank = 64 * rank + (level[rank] & -level[rank]).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class Vocabulary:
    """BPE tokens ordered by rank, where a token's id is its rank. Must include all 256 single-byte tokens."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        pairs = sorted(
            ((ranks[token[:split_pos]] << 32) + ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.classes = character_classes()
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()

    @classmethod
    def load(
        cls, filename: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> Self:
        """Load a file with one base64 token and its rank per line. `folder` defaults to $TOKENIZER_DIR."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        tokens = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls([tokens[rank] for rank in range(len(tokens))])

    def pair_ranks(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair cannot be merged."""
        keys = (left << 32) + right
        indices = self._pairs.searchsorted(keys)
        return np.where(self._pairs[indices] == keys, self._pair_ranks[indices], _NONE)

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each pre-token as a list of token ids. Pre-tokens already in the vocabulary skip merging."""
        dict_encoded = pieces.dictionary_encode()
        whole_token_ids = (
            pc.index_in(dict_encoded.dictionary, self.tokens)
            .fill_null(_NONE)
            .to_numpy()
        )
        return (
            _Merger(self, dict_encoded.dictionary, whole_token_ids)
            .finish()
            .take(dict_encoded.indices)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, offsets = split_texts(texts, self.classes)
        ids = self.encode_pieces(pieces)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
        data, offsets = to_utf8_buffer(
            self.tokens.take(
                pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
            )
        )
        return to_binary_array(
            data,
            offsets[lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())],
        )


class _Merger:
    """Applies BPE merges to one doubly linked list of token ids, with a separator before and after each pre-token."""

    def __init__(self, vocabulary: Vocabulary, pieces: pa.Array, whole: np.ndarray):
        data, offsets = to_utf8_buffer(pc.if_else(whole == _NONE, pieces, b"\0"))
        ids = vocabulary.byte_ids[data]
        ids[offsets[:-1][whole != _NONE]] = whole[whole != _NONE]
        self.vocabulary = vocabulary
        self.ids = np.insert(ids, offsets, _NONE)
        self.gaps = offsets + np.arange(len(offsets))
        positions = np.arange(len(self.ids))
        self.previous = positions - 1
        self.next = positions + 1
        # Merge rank of the pair starting at each position. Queue entries with a different rank are stale.
        self.ranks = np.full(len(self.ids), _NONE, np.int32)
        self.queue = RankQueue(len(vocabulary.tokens))
        self._enqueue(
            positions[:-1], vocabulary.pair_ranks(self.ids[:-1], self.ids[1:])
        )

    def finish(self) -> pa.Array:
        while self.queue:
            rank, positions = self.queue.pop()
            valid_positions = positions[self.ranks[positions] == rank]
            if len(valid_positions):
                valid_positions.sort()
                self._merge(rank, valid_positions)
        remaining = np.flatnonzero(self.ids != _NONE)
        return to_list_array(
            self.ids[remaining].astype(np.int32), np.searchsorted(remaining, self.gaps)
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs of one rank in bulk, with the same result as merging sequentially from left to right."""
        left = self._without_overlaps(positions)
        right = self.next[left]
        prev_pos, next_pos = self.previous[left], self.next[right]
        adjacent = (next_pos[:-1] == left[1:]).nonzero()[0]
        prev_ids = self.ids[prev_pos]
        prev_pos[adjacent + 1], prev_ids[adjacent + 1] = left[adjacent], rank
        prev_ranks = self.vocabulary.pair_ranks(prev_ids, rank)
        next_ranks = self.vocabulary.pair_ranks(rank, self.ids[next_pos])

        # A new pair with a lower rank takes priority, so requeue the merges to its right.
        preempted = (
            ((prev_ranks >= 0) & (prev_ranks < rank))
            | ((next_ranks >= 0) & (next_ranks < rank))
        ).nonzero()[0]
        if len(preempted):
            num_merges = preempted[0] + 1
            self.queue.push(rank, positions[positions > left[preempted[0]]])
            left, right, prev_pos, next_pos, prev_ranks, next_ranks = (
                values[:num_merges]
                for values in (left, right, prev_pos, next_pos, prev_ranks, next_ranks)
            )
            adjacent = adjacent[adjacent + 1 < num_merges]

        self.ids[left], self.ids[right], self.ranks[right] = rank, _NONE, _NONE
        self.next[left], self.previous[next_pos] = next_pos, left
        next_ranks[adjacent] = _NONE
        self._enqueue(left, next_ranks)
        self._enqueue(prev_pos, prev_ranks)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop every second pair in a run such as "aaaa", since it shares a symbol with the previous pair."""
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - run_starts) % 2 == 0]

    def _enqueue(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.ranks[positions] = ranks
        order = (ranks != _NONE).nonzero()[0]
        if len(order):
            order = order[ranks[order].argsort()]
            positions, ranks = positions[order], ranks[order]
            boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(order)]):
                self.queue.push(ranks.item(start), positions[start:end])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, without special tokens.

    A null or empty text yields no ids. Duplicate rows are preserved.
    """
    return docs.select(
        "doc_id",
        make_text_udf(vocabulary.encode, "array<int>", SLICE_BYTES)("text").alias(
            "ids"
        ),
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and the bytes `decoded` from its `ids`, skipping nulls and unknown ids."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded_df.select("doc_id", decode("ids").alias("decoded"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in a single pass, returning the columns of both."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return to_struct_array(ids=ids, decoded=vocabulary.decode(ids))

    round_trip_udf = make_text_udf(
        round_trip, "ids array<int>, decoded binary", SLICE_BYTES
    )
    return docs.select("doc_id", round_trip_udf("text").alias("coded")).select(
        "doc_id", "coded.*"
    )
