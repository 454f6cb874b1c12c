"""Find the core of a large near-duplicate group: the texts that can skip pairwise comparison with each other.

Each text in the group is compared once, against the group's centre.

When only clusters are needed, the centre is the group's most central text, and any text similar to it is in
its cluster. When links are counted, the centre is the set C of shingles found in most of a small reference
sample. Two texts missing m and m' of these, with e and e' extra shingles, share at least |C| - m - m' of at most
|C| + e + e' shingles. So for a threshold t, all texts with m + t e <= (1 - t) |C| / 2 are pairwise similar.

Both rules hold for any centre. A poor choice only shrinks the core and never changes the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, comma_separated, project
from quotewright.llm.groups import salted_join, materialize
from quotewright.llm.shingles import Words
from quotewright.llm.texts import batch_ranges, group_starts, to_utf8_buffer
from quotewright.operators.joins import LookupTable
from quotewright.settings import SHUFFLE_PARTITIONS

# Up to this many blocks, comparing all pairs in a group costs little more than finding its core.
_SMALL_GROUP_BLOCKS = 3

_REFERENCE_SAMPLE_SIZE = 5
_SLICE_BYTES = 2 << 20

# Prevents floating-point error from accepting a text just outside the bound.
_MARGIN = 1 - 1e-9


@dataclass(frozen=True)
class CoreRule:
    """Core membership rule. Core texts are pairwise similar with `count_links`; otherwise they only share a cluster."""

    shingle_words: int
    threshold: float
    count_links: bool

    def admits(self, sample: pa.Array, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts in the core, centred on the shingles found in most of the reference `sample`."""
        shingles, offsets = Words(pa.concat_arrays([sample, texts])).shingle_sets(
            self.shingle_words
        )
        in_centre = 2 * np.bincount(
            shingles[: offsets[len(sample)]], minlength=shingles.max() + 1
        ) > len(sample)
        num_shared = np.add.reduceat(
            in_centre[shingles], offsets[len(sample) : -1], dtype=np.int64
        )
        centre_size = np.count_nonzero(in_centre)
        num_extra = np.diff(offsets[len(sample) :]) - num_shared
        if self.count_links:
            return (
                centre_size - num_shared + self.threshold * num_extra
                <= (1 - self.threshold) * centre_size / 2 * _MARGIN
            )
        return num_shared / (centre_size + num_extra) >= self.threshold

    def sift(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the core items. Rows must be sorted by `home` and `lane`, with each bucket's reference sample first."""
        current_key, sample = None, []
        for batch in batches:
            for start, end in pairwise(
                [*group_starts(batch, "home", "lane", "measured"), len(batch)]
            ):
                rows = batch[start:end]
                if (
                    bucket_key := (rows["home"][0].as_py(), rows["lane"][0].as_py())
                ) != current_key:
                    current_key, sample = bucket_key, []
                if not rows["measured"][0].as_py():
                    sample.append(rows["text"])
                    continue
                for slice_start, slice_end in batch_ranges(
                    to_utf8_buffer(rows["text"])[1], _SLICE_BYTES
                ):
                    sub_batch = rows[slice_start:slice_end]
                    yield sub_batch.select(["item"]).filter(
                        self.admits(pa.concat_arrays(sample), sub_batch["text"])
                    )


def find_cores(
    assignments_df: DataFrame, units_df: DataFrame, rule: CoreRule, block_load: int
) -> DataFrame | None:
    """Return the `item` of each text in the core of its group (`home`), or None if there are no large groups.

    `assignments_df` also holds each item's join `key` into `units_df`, its `load` and its collision count (`crowd`).
    Each group is hashed into buckets (`lane`). Every bucket receives a copy of the reference sample (`panel`)
    and compares its texts against it in one streaming pass.
    """
    sample_size = _REFERENCE_SAMPLE_SIZE if rule.count_links else 1
    sample_exprs = comma_separated(
        f"max_by(item, crowd) FILTER (WHERE pmod(hash(item), {sample_size}) = {n})"
        for n in range(sample_size)
    )
    groups_df = aggregate(
        assignments_df,
        ["home"],
        group_size="count(*)",
        total="sum(load)",
        panel=f"array({sample_exprs})",
    )
    large_groups_df = materialize(
        groups_df.filter(f"total > {_SMALL_GROUP_BLOCKS * block_load}")
    )
    if large_groups_df.isEmpty():
        return None
    members_df = project(
        salted_join(assignments_df, large_groups_df, "home", "item"),
        "key",
        "item",
        "home",
        lanes=f"least(ceil(total / {block_load}), {SHUFFLE_PARTITIONS.of(assignments_df.sparkSession)})",
        seated="array_contains(panel, item)",
    )
    target_buckets = "concat(array(pmod(xxhash64(item), lanes)), IF(seated, sequence(0L, lanes - 1), array()))"
    texts_df = LookupTable(members_df, ["key"]).join(units_df).dropDuplicates(["key"])
    bucketed_df = project(
        texts_df,
        "home",
        "item",
        "text",
        f"posexplode({target_buckets}) AS (visit, lane)",
    )
    bucketed_df = project(
        bucketed_df, "home", "lane", "item", "text", measured="visit = 0"
    )
    sorted_df = bucketed_df.repartition("home", "lane").sortWithinPartitions(
        "home", "lane", "measured"
    )
    return materialize(sorted_df.mapInArrow(rule.sift, "item bigint"))
