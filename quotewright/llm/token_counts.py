"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. A leaf covers a span of pre-tokens, and every node stores the character
and token counts of its subtree. The character counts locate the leaves an edit affects. Only those leaves,
and any neighbours whose pre-token boundaries shift, are re-encoded before their ancestors' sums are updated.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, project
from quotewright.llm.bpe import SLICE_BYTES, Vocabulary
from quotewright.llm.pretokens import LOOKAHEAD, expand_pattern, split_texts
from quotewright.llm.texts import (
    ROW_KEY,
    lengths_to_bounds,
    sanitize_text,
    to_struct_array,
    make_text_udf,
)

LEAF_PIECES = 32

# Index of the root's token count in a serialized tree, which is flattened in row-major order.
_ROOT_TOKENS = 3


def build_trees(
    docs: DataFrame, vocabulary: Vocabulary, leaf_pieces: int = LEAF_PIECES
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, segment `tree` and the `row_key` that links the tree to its text.

    Null or empty text has zero tokens. Texts are never truncated, and duplicate rows each get a tree.
    """

    def build_batch(texts: pa.Array) -> pa.Array:
        pretokens, bounds = split_texts(texts, vocabulary.classes)
        prefix_sums = _running_totals(pretokens, vocabulary)
        leaves = (
            _build_leaves(prefix_sums, start, end, -(-(end - start) // leaf_pieces))
            for start, end in pairwise(bounds)
        )
        return _serialize_trees([SegmentTree.over(sums) for sums in leaves])

    trees = docs.select(
        "doc_id",
        "text",
        make_text_udf(build_batch, "array<int>", SLICE_BYTES)("text").alias("tree"),
    )
    return project(
        trees,
        "doc_id",
        f"bigint(tree[{_ROOT_TOKENS}]) AS n_tokens",
        "tree",
        row_key=ROW_KEY,
    )


def apply_edits(
    trees: DataFrame,
    changes: DataFrame,
    vocabulary: Vocabulary,
    leaf_pieces: int = LEAF_PIECES,
) -> DataFrame:
    """Apply text edits to the segment trees. The result can be stored and edited again.

    `changes` has rows only for edited documents: `doc_id`, the `text` before the change, and `edits`,
    an array of (start, end, replacement) with end-exclusive code point offsets into that text.
    The result has the columns of `trees` plus `n_tokens_before`, `n_edits`, `reencoded_chars` and
    `edited_text`, which is null for unedited documents.

    Edits are applied in position order and clamped to the text. An edit that overlaps an earlier one
    starts where that one ends. A null replacement deletes the span; edits with a null position are ignored.
    Edits from multiple rows for one document are merged and deduplicated. Changes with no matching tree
    are ignored.
    """
    valid_edits_expr = (
        "filter(edits, edit -> edit.start IS NOT NULL AND edit.end IS NOT NULL)"
    )
    merged_changes = aggregate(
        project(
            changes, row_key=ROW_KEY, text=sanitize_text("text"), edits=valid_edits_expr
        ),
        ["row_key"],
        text="any_value(text)",
        edits="array_distinct(flatten(collect_set(edits)))",
    )
    edit_udf = make_text_udf(
        partial(_apply_edits_batch, vocabulary, leaf_pieces),
        "tree array<int>, text string, reencoded_chars bigint",
        SLICE_BYTES,
    )
    joined = trees.select("doc_id", "n_tokens", "tree", "row_key").join(
        merged_changes, "row_key", "left"
    )
    return project(
        joined.withColumn(
            "new", edit_udf("text", "IF(size(edits) > 0, tree, NULL)", "edits")
        ),
        "doc_id",
        n_tokens=f"coalesce(new.tree[{_ROOT_TOKENS}], n_tokens)",
        tree="coalesce(new.tree, tree)",
        row_key="IF(new.text IS NULL, row_key, named_struct('id', doc_id, 'hash', xxhash64(new.text)))",
        n_tokens_before="n_tokens",
        n_edits="bigint(coalesce(array_size(edits), 0))",
        reencoded_chars="new.reencoded_chars",
        edited_text="new.text",
    )


class SegmentTree:
    """An array-backed tree of (character, token) counts. Row 1 is the root; row n sums rows 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), np.int32))
        tree._fill(capacity, leaves)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the row index and start offset of the leaf containing the character at `position`."""
        node, offset = 1, 0
        while 2 * node < len(self.sums):
            node *= 2
            if position >= offset + self.sums.item(node, 0):
                node, offset = node + 1, offset + self.sums.item(node, 0)
        return node, offset

    def replace(self, start: int, end: int, leaves: np.ndarray) -> None:
        """Replace the leaves in rows [start, end), rebuilding the tree if the leaf count changes."""
        if len(leaves) == end - start:
            self._fill(start, leaves)
        else:
            trailing = self.sums[end:]
            leaf_chunks = [
                self.sums[len(self.sums) // 2 : start],
                leaves,
                trailing[trailing[:, 0] > 0],
            ]
            self.sums = self.over(np.concatenate(leaf_chunks)).sums

    def _fill(self, start: int, leaves: np.ndarray) -> None:
        end = start + len(leaves)
        self.sums[start:end] = leaves
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            self.sums[start:end] = (
                self.sums[2 * start : 2 * end : 2]
                + self.sums[2 * start + 1 : 2 * end : 2]
            )


class _Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class _Region(NamedTuple):
    """A range of leaves (zero-based first index and count) and the pre-tokens it covers after editing."""

    first: int
    leaves: int
    pieces: list[str]


def _apply_edits_batch(
    vocabulary: Vocabulary,
    leaf_pieces: int,
    texts: pa.Array,
    stored: pa.Array,
    edits: pa.Array,
) -> pa.Array:
    trees = [None] * len(stored)
    new_texts = [None] * len(stored)
    reencoded_chars = np.zeros(len(stored), np.int64)
    pattern, dirty_regions = re.compile(expand_pattern(vocabulary.classes)), []
    for row in np.flatnonzero(stored.is_valid()):
        tree = trees[row] = SegmentTree(np.array(stored[row].values).reshape(-1, 2))
        new_texts[row], sorted_edits = _splice(texts[row].as_py(), edits[row].as_py())
        # Process right to left so that rebuilding a tree does not shift the leaf indices of pending regions.
        dirty_regions += [
            (row, region)
            for region in reversed(
                list(
                    _resplit_edited_regions(tree, new_texts[row], sorted_edits, pattern)
                )
            )
        ]

    prefix_sums = _running_totals(
        pa.array(
            [p for _, region in dirty_regions for p in region.pieces], pa.binary()
        ),
        vocabulary,
    )
    bounds = lengths_to_bounds([len(region.pieces) for _, region in dirty_regions])
    for (row, region), (start, end) in zip(
        dirty_regions, pairwise(bounds), strict=True
    ):
        n_leaves = -(-(end - start) // leaf_pieces)
        leaves = _build_leaves(
            prefix_sums,
            start,
            end,
            n_leaves if n_leaves > 2 * region.leaves else region.leaves,
        )
        first_node = len(trees[row].sums) // 2 + region.first
        trees[row].replace(first_node, first_node + region.leaves, leaves)
        reencoded_chars[row] += leaves[:, 0].sum()
    return to_struct_array(
        tree=_serialize_trees(trees),
        text=pa.array(new_texts, pa.string()),
        reencoded_chars=reencoded_chars,
    )


def _splice(text: str, edits: list[dict]) -> tuple[str, list[_Edit]]:
    """Return the edited text and the applied edits, sorted, clamped to the text and non-overlapping."""
    sorted_edits, parts, cursor = [], [], 0
    for start, end, replacement in sorted(
        (edit["start"], edit["end"], edit["replacement"] or "") for edit in edits
    ):
        start = min(max(start, cursor), len(text))
        parts += [text[cursor:start], replacement]
        cursor = min(max(end, start), len(text))
        sorted_edits.append(_Edit(start, cursor, replacement))
    return "".join([*parts, text[cursor:]]), sorted_edits


def _resplit_edited_regions(
    tree: SegmentTree, new_text: str, edits: Sequence[_Edit], pattern: re.Pattern
) -> Iterator[_Region]:
    """Re-split from just before each edit until a pre-token boundary realigns with an existing leaf boundary."""
    pending, shift, edit_end = deque(edits), 0, 0
    while pending:
        first_node, old_offset = tree.leaf_at(max(pending[0].start - LOOKAHEAD, 0))
        node = first_node
        new_offset = old_offset + shift
        pretokens = []
        while (
            node == first_node
            or old_offset < edit_end
            or new_offset != old_offset + shift
        ):
            node, old_offset = node + 1, old_offset + tree.sums.item(node, 0)
            while pending and pending[0].start - LOOKAHEAD < old_offset:
                edit_start, edit_end, replacement = pending.popleft()
                shift += len(replacement) - (edit_end - edit_start)
            while old_offset >= edit_end and new_offset < old_offset + shift:
                pretokens.append(pattern.match(new_text, new_offset)[0])
                new_offset += len(pretokens[-1])
        yield _Region(first_node - len(tree.sums) // 2, node - first_node, pretokens)


def _running_totals(pretokens: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return prefix sums of the pre-tokens' character and token counts, starting at zero."""
    char_offsets = lengths_to_bounds(
        pc.utf8_length(pretokens.view(pa.string())).to_numpy()
    )
    return np.column_stack(
        [char_offsets, vocabulary.encode_pieces(pretokens).offsets.to_numpy()]
    )


def _build_leaves(
    prefix_sums: np.ndarray, start: int, end: int, n_leaves: int
) -> np.ndarray:
    """Distribute a span of pre-tokens evenly over `n_leaves` leaves and return each leaf's sums."""
    boundary_sums = prefix_sums[
        start + np.arange(n_leaves + 1) * (end - start) // max(n_leaves, 1)
    ]
    return boundary_sums[1:] - boundary_sums[:-1]


def _serialize_trees(trees: Sequence[SegmentTree | None]) -> pa.Array:
    return pa.array(
        [tree and tree.sums.ravel() for tree in trees], pa.list_(pa.int32())
    )
