"""Cluster MinHash collisions into verified groups of near-duplicates without materializing candidate pairs.

Texts with identical words are deduplicated into one item. Colliding items are grouped by the smallest item id
they collide with (`home`), and each group is split into blocks of bounded size. The items of two blocks that
share any bucket form a tile, where one matrix product gives all exact Jaccard similarities. A tile emits only
each item's link count and a spanning star. Each pair belongs to at most one tile, so the counts can be summed.

For a large group, a core whose links are known without tile comparisons is extracted first. Only texts outside
the core are compared, with the core and with each other, so a dense cluster of any size takes linear time.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, project
from quotewright.llm.cores import CoreRule, find_cores
from quotewright.llm.groups import (
    salted_join,
    merge_join,
    materialize,
    with_group_totals,
)
from quotewright.llm.shingles import MinHasher, Words
from quotewright.llm.texts import (
    batch_ranges,
    group_starts,
    make_text_udf,
    to_utf8_buffer,
)
from quotewright.operators.components import contract_to_stars
from quotewright.settings import Setting

# Target load per block: the total size of its texts in bytes, plus _ITEM_LOAD of overhead per text.
BLOCK_LOAD = Setting("spark.quotewright.llm.blockLoad", 4 << 20)

_ITEM_LOAD = 3_072
_SLICE_BYTES = 2 << 20
_MATRIX_CELLS = 4 << 20


def classify(
    units: DataFrame,
    hasher: MinHasher,
    assign_buckets: Callable[[DataFrame], DataFrame],
    threshold: float,
    count_links: bool = True,
    signed: DataFrame | None = None,
) -> DataFrame:
    """Cluster units (`key`, `text`) into connected components, linking pairs with similarity >= `threshold`.

    `assign_buckets` maps (`item`, `signature`) rows to (`item`, `bucket`) rows; items that share a bucket
    are compared. Returns each unit's `key`, the minimum key among its exact duplicates (`copy_key`) and in
    its cluster (`class_key`), `class_size`, and `n_links`, the number of other units similar to it.
    A unit with too few words for the hasher forms a singleton cluster. If `count_links` is false, `n_links`
    is null; the clusters are the same, but large ones are cheaper to compute.

    To reuse precomputed signatures, pass `signed`, a materialized DataFrame with `key`, `digest`,
    `signature` and `bytes`. Only the units it contains are clustered.
    """
    if signed is None:
        sign = make_text_udf(
            hasher.sign, "digest binary, signature binary", _SLICE_BYTES
        )
        signed = materialize(
            project(
                units.withColumn("signed", sign("text")),
                "key",
                "signed.*",
                bytes="octet_length(text)",
            )
        )
    eligible = signed.filter("digest IS NOT NULL")
    too_short = signed.filter("digest IS NULL")
    deduplicated = aggregate(
        eligible,
        ["digest"],
        copy_key="min(key)",
        group_size="count(*)",
        bytes="max(bytes)",
        signature="first(signature)",
    )
    items = materialize(extend(deduplicated, item="monotonically_increasing_id()"))

    bucketed = assign_buckets(items.select("item", "signature"))
    colliding = materialize(
        with_group_totals(bucketed, "bucket", "item", "group_size > 1", hub="min(item)")
    )
    placed = _place(
        items, colliding, units, CoreRule(hasher.shingle_words, threshold, count_links)
    )
    tiles = _tiles(colliding.select("item", "bucket"), placed, units)
    sorted_tiles = tiles.repartition("low", "high").sortWithinPartitions(
        "low", "high", "block", "item"
    )
    comparator = _TileComparator(hasher.shingle_words, threshold)
    links = materialize(
        sorted_tiles.mapInArrow(
            comparator.compare, "item bigint, hub bigint, n_links bigint"
        )
    )
    links = links.unionByName(placed.filter("core").select(*links.columns))

    clustered = salted_join(
        eligible.select("key", "digest"),
        _summarize_links(items, links),
        "digest",
        "key",
    )
    singletons = project(
        too_short, "key", copy_key="key", class_key="key", class_size="1L", n_links="0L"
    )
    clusters = clustered.select(*singletons.columns).unionByName(singletons)
    return clusters if count_links else extend(clusters, n_links="bigint(NULL)")


def find_earliest_matches(
    items: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
    with_text: Callable[[DataFrame], DataFrame],
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Return each `item` that matches another owner's item, with the smallest such owner as `earliest`.

    Matches are not transitive, so items may overlap. `items` is a materialized DataFrame with `item`, `owner`,
    `bytes` and `sought`; buckets with no `sought` item are skipped. `assign_buckets` adds a `bucket` to its
    rows, and `with_text` adds the `text` to (`item`, `seats`) rows, where `seats` lists the item's buckets.
    """
    block_load = BLOCK_LOAD.of(items.sparkSession)
    bucketed = assign_buckets(items)
    bucket_aggs = {
        "n_blocks": f"ceil(sum(bytes + {_ITEM_LOAD}L) / {block_load})",
        "mixed": "min(owner) < max(owner)",
    }
    fingerprint = {"least": "min(item)", "checksum": "bit_xor(xxhash64(item))"}
    buckets = aggregate(
        bucketed, ["bucket"], sought="max(sought)", **bucket_aggs, **fingerprint
    ).filter("mixed AND sought")
    # Near-duplicates collide in many bands. Deduplicate buckets with identical items, since one finds all their links.
    buckets = aggregate(
        buckets, [*fingerprint, "n_blocks"], bucket="min(bucket)"
    ).select("bucket", "n_blocks")
    members = materialize(
        merge_join(
            bucketed.select("bucket", "item", "owner"), materialize(buckets), "bucket"
        )
    )
    item_buckets = materialize(
        aggregate(
            members, ["item"], seats="collect_list(struct(bucket, n_blocks, owner))"
        )
    )
    replicated = project(
        materialize(with_text(item_buckets)), "item", "text", "inline(seats)"
    )
    replicated = extend(
        extend(replicated, block="pmod(xxhash64(item), n_blocks)"),
        other="explode(sequence(0, n_blocks - 1))",
    )
    base_expr = "shiftright(bucket, 1)"
    tile_key = {
        "low": f"{base_expr} + least(block, other)",
        "high": f"{base_expr} + greatest(block, other)",
    }
    tiles = project(replicated, "block", "item", "owner", "text", **tile_key)
    sorted_tiles = tiles.repartition("low", "high").sortWithinPartitions(
        "low", "high", "block"
    )
    matches = sorted_tiles.mapInArrow(
        _TileComparator(shingle_words, threshold).partners,
        "item bigint, earliest bigint",
    )
    return aggregate(matches, ["item"], earliest="min(earliest)")


def _place(
    items: DataFrame, colliding: DataFrame, units: DataFrame, rule: CoreRule
) -> DataFrame:
    """Assign each colliding item a `block` and a `party`, the block range that items colliding with it are sent to.

    The range is the item's own block, or all blocks of its `core`. For core items, `hub` and `n_links`
    describe the links within the core.
    """
    block_load = BLOCK_LOAD.of(items.sparkSession)
    item_stats = project(
        items,
        "item",
        "copy_key AS key",
        "group_size AS copies",
        load=f"bigint(bytes) + {_ITEM_LOAD}",
    )
    item_groups = aggregate(
        colliding, ["item"], home="min(hub)", crowd="sum(group_size)"
    )
    grouped = materialize(merge_join(item_groups, item_stats, "item"))
    if (core_items := find_cores(grouped, units, rule, block_load)) is None:
        grouped = extend(grouped, core="false")
    else:
        grouped = materialize(
            merge_join(grouped, extend(core_items, core="true"), "item", "left").fillna(
                {"core": False}
            )
        )

    group_aggs = {
        "n_blocks": f"ceil(sum(load) / {block_load})",
        "hub": "min(item)",
        "all_copies": "sum(copies)",
    }
    grouped = with_group_totals(
        extend(grouped, base="shiftright(xxhash64(home, core), 1)"),
        "base",
        "item",
        **group_aggs,
    )
    placed = extend(
        grouped,
        block="base + pmod(xxhash64(item), n_blocks)",
        n_links="all_copies - copies",
    )
    block_range_expr = "struct(IF(core, base, block) AS first, IF(core, base + n_blocks - 1, block) AS last)"
    return materialize(
        project(
            placed,
            "item",
            "key",
            "copies",
            "block",
            "core",
            "hub",
            "n_links",
            party=block_range_expr,
        )
    )


def _tiles(colliding: DataFrame, placed: DataFrame, units: DataFrame) -> DataFrame:
    """Replicate each colliding item's text once per block it is compared with, keyed by tile (`low`, `high`)."""
    members = merge_join(colliding, placed.select("item", "party"), "item")
    cross_block = with_group_totals(
        members, "bucket", "item", "size(parties) > 1", parties="collect_set(party)"
    )
    block_ranges = aggregate(cross_block, ["item"], met="flatten(collect_set(parties))")
    targets_expr = "IF(core, array_except(met, array(party)), array_union(array(party), coalesce(met, array())))"
    routes = project(
        placed.join(block_ranges, "item", "left"),
        "item",
        "key",
        "copies",
        "block",
        others=targets_expr,
    )
    replicated = merge_join(
        units, materialize(routes.filter("size(others) > 0")), "key"
    ).dropDuplicates(["key"])
    replicated = extend(
        extend(replicated, party="explode(others)"),
        other="explode(sequence(party.first, party.last))",
    )
    return project(
        replicated,
        "block",
        "item",
        "copies",
        "text",
        low="least(block, other)",
        high="greatest(block, other)",
    )


def _summarize_links(items: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per item with its total link count, cluster key and cluster size."""
    edges = project(
        links.filter("item != hub"), high="greatest(item, hub)", low="least(item, hub)"
    )
    roots = project(contract_to_stars(edges), item="high", root="low")
    item_stats = items.select("item", "digest", "copy_key", "group_size")
    linked = merge_join(
        aggregate(links, ["item"], n_links="sum(n_links)").join(roots, "item", "left"),
        item_stats,
        "item",
    )
    members = materialize(
        project(
            linked,
            "item",
            "n_links",
            "copy_key",
            copies="group_size",
            root="coalesce(root, item)",
        )
    )
    clusters = with_group_totals(
        members, "root", "item", class_key="min(copy_key)", class_size="sum(copies)"
    )
    return materialize(
        extend(
            merge_join(
                item_stats,
                clusters.select("item", "n_links", "class_key", "class_size"),
                "item",
                "left",
            ),
            class_key="coalesce(class_key, copy_key)",
            class_size="coalesce(class_size, group_size)",
            n_links="coalesce(n_links, 0) + group_size - 1",
        )
    )


class _TileComparator:
    def __init__(self, shingle_words: int, threshold: float):
        self.shingle_words = shingle_words
        self.threshold = threshold

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_bounds in _rebatch_by_tile(batches):
            shingles, bounds = Words(batch["text"]).shingle_sets(self.shingle_words)
            items, blocks, copies = (
                batch[name].to_numpy() for name in ("item", "block", "copies")
            )
            hubs, n_links = items.copy(), np.zeros_like(items)
            is_cross_block = batch["low"].to_numpy() != batch["high"].to_numpy()
            for start, end in pairwise(tile_bounds):
                # Skip one-sided tiles: an item colliding with a core goes to all its blocks, even those with no rows here.
                if is_cross_block[start] and blocks[start] == blocks[end - 1]:
                    continue
                adjacency = self._similar(
                    shingles, bounds[start : end + 1], blocks[start:end]
                )
                n_links[start:end] = np.einsum("ij,j->i", adjacency, copies[start:end])
                hubs[start:end] = items[start:end][_connected_components(adjacency)]
            yield pa.record_batch(
                {"item": items, "hub": hubs, "n_links": n_links}
            ).filter(n_links > 0)

    def partners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_bounds in _rebatch_by_tile(batches):
            shingles, bounds = Words(batch["text"]).shingle_sets(self.shingle_words)
            blocks, batch_owners = (
                batch[name].to_numpy() for name in ("block", "owner")
            )
            earliest = batch_owners.copy()
            has_match = np.zeros(len(batch_owners), bool)
            for start, end in pairwise(tile_bounds):
                owners = batch_owners[start:end]
                adjacency = self._similar(
                    shingles, bounds[start : end + 1], blocks[start:end]
                ) & (owners[:, None] != owners)
                earliest[start:end] = np.where(adjacency, owners, owners.max()).min(
                    axis=1
                )
                has_match[start:end] = adjacency.any(axis=1)
            yield pa.record_batch({"item": batch["item"], "earliest": earliest}).filter(
                has_match
            )

    def _similar(
        self, shingles: np.ndarray, bounds: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Return the adjacency matrix of similar texts in a tile. With two blocks, only cross-block pairs count."""
        sizes = np.diff(bounds)
        split = np.count_nonzero(blocks == blocks[0])
        left = slice(split)
        right = slice(split % len(sizes), None)

        order = np.argsort(shingles[bounds[0] : bounds[-1]])
        is_repeat = np.diff(shingles[bounds[0] + order]) == 0
        is_shared = np.append(is_repeat, False) | np.append(False, is_repeat)
        row_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
        col_indices = np.cumsum(np.append(True, ~is_repeat)[is_shared]) - 1

        intersection = np.zeros((len(sizes[left]), len(sizes[right])))
        chunk_cols = _MATRIX_CELLS // len(sizes) + 1
        for first_col in range(0, col_indices.max(initial=-1) + 1, chunk_cols):
            start, end = np.searchsorted(
                col_indices, [first_col, first_col + chunk_cols]
            )
            incidence = np.zeros(
                (len(sizes), col_indices[end - 1] - first_col + 1), np.float32
            )
            incidence[row_indices[start:end], col_indices[start:end] - first_col] = 1
            intersection += incidence[left] @ incidence[right].T

        adjacency = np.zeros((len(sizes), len(sizes)), bool)
        adjacency[left, right] = (
            intersection / (sizes[left, None] + sizes[right] - intersection)
            >= self.threshold
        )
        np.fill_diagonal(adjacency, False)
        return adjacency | adjacency.T


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by tile into small batches of complete tiles, yielding each with its tile boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = group_starts(rows, "low", "high")
        for first, end in batch_ranges(
            to_utf8_buffer(rows["text"])[1][starts], _SLICE_BYTES
        ):
            yield rows[starts[first] : starts[end]], starts[first : end + 1] - starts[
                first
            ]
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
