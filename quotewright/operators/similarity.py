"""Find similar symbols by the cosine similarity of their daily return vectors.

There are two search strategies:

* Approximate search uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) to reduce each
  vector to a short signature. Only signatures go into the hash tables. Pairs that collide and have a small
  Hamming distance are joined to their vectors once to compute their exact similarity.
* Exact search compares all symbols whose trading days overlap enough to reach the threshold. Vectors are
  grouped into tiles of bounded size, and each tile is one matrix product, so pairs are never emitted as rows.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quotewright import settings
from quotewright.functions.columns import aggregate, evaluate_once, extend, project
from quotewright.operators import measures
from quotewright.operators.components import contract_to_stars
from quotewright.operators.joins import LookupTable
from quotewright.operators.prices import MIN_RETURNS
from quotewright.operators.series import Series
from quotewright.session import pickle_module_by_value
from quotewright.sources.scratch import materialise

pickle_module_by_value(__name__)

_SIGNATURE_SCHEMA = "symbol string, signature array<bigint>, buckets array<bigint>"
_FOREST_SCHEMA = "high string, low string, links bigint"
_SIGNATURE_BITS = 512
_MIN_HASH_BITS = 3
_DAYS_PER_CHUNK = 512
_ROWS_PER_CHUNK = 128


class _LshParams(NamedTuple):
    """LSH parameters: hash table count, signature bits per table, and maximum Hamming distance for candidates."""

    tables: int
    bits: int
    max_distance: int
    seed: int

    @classmethod
    def plan(
        cls,
        num_symbols: int,
        block_size: int,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> Self:
        """Choose parameters so that a bucket holds about an eighth of a block.

        The `miss_rate` budget is split evenly between the hash tables and the Hamming distance filter.
        """
        bits = max(_MIN_HASH_BITS, (8 * num_symbols // block_size).bit_length())
        flip_prob = math.acos(threshold) / math.pi
        distances = np.arange(_SIGNATURE_BITS + 1)
        binomial_coeffs = np.array(
            [math.comb(_SIGNATURE_BITS, distance) for distance in distances], float
        )
        pmf = (
            binomial_coeffs
            * flip_prob**distances
            * (1 - flip_prob) ** (_SIGNATURE_BITS - distances)
        )
        max_distance = int(np.searchsorted(pmf.cumsum(), 1 - miss_rate / 2))
        miss_probs = 1 - (1 - distances[: max_distance + 1] / _SIGNATURE_BITS) ** bits
        tables = bisect_left(
            range(1 << 31),
            True,
            key=lambda n: pmf[: len(miss_probs)] @ miss_probs**n <= miss_rate / 2,
        )
        return cls(tables, bits, max_distance, seed)


def find_similar_pairs(
    returns: DataFrame, threshold: float, miss_rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Use LSH to find distinct pairs with a similarity of at least `threshold`, reporting their exact similarity.

    A pair exactly at the threshold is missed with probability `miss_rate`; more similar pairs are missed less often.
    """
    if not 0 < miss_rate < 1:
        raise ValueError("the miss rate must lie between 0 and 1")
    vectors = materialise(
        _build_unit_vectors(returns, threshold).select("symbol", "days", "weights")
    )
    block_size = settings.SIMILARITY_BLOCK.of(returns.sparkSession)
    lsh = _LshParams.plan(vectors.count(), block_size, threshold, miss_rate, seed)
    signatures = materialise(
        vectors.mapInArrow(
            lambda batches: _compute_signatures(batches, lsh, block_size),
            _SIGNATURE_SCHEMA,
        )
    )

    pairs = materialise(_find_candidate_pairs(signatures, block_size, lsh.max_distance))
    for side in "ab":
        columns = {
            f"symbol_{side}": "symbol",
            f"vector_{side}": "map_from_arrays(days, weights)",
        }
        pairs = LookupTable(project(vectors, **columns), [f"symbol_{side}"]).join(pairs)
    products = "map_values(map_zip_with(vector_a, vector_b, (day, a, b) -> coalesce(a * b, 0)))"
    scored = evaluate_once(
        pairs,
        similarity=f"aggregate({products}, 0D, (total, product) -> total + product)",
    )
    return scored.filter(f"similarity >= {threshold!r}D").select(
        "symbol_a", "symbol_b", "similarity"
    )


def find_connected_components(returns: DataFrame, threshold: float) -> DataFrame:
    """Return each symbol's degree, and the minimum symbol and size of its connected component.

    Edges connect symbols with a similarity of at least `threshold`. Each tile emits only degrees
    and a spanning forest, so even a very large component does not shuffle all of its pairs.
    """
    vectors = materialise(_build_unit_vectors(returns, threshold))
    tiles = _tile_by_date_range(
        vectors, settings.SIMILARITY_BLOCK.of(returns.sparkSession)
    )
    forests = materialise(
        tiles.applyInArrow(
            lambda tile: _build_spanning_forest(tile, threshold), _FOREST_SCHEMA
        )
    )

    edges = (
        project(vectors, high="symbol", low="symbol", links="0L")
        .union(forests)
        .union(extend(contract_to_stars(forests.filter("low < high")), links="0L"))
    )
    members = materialise(
        aggregate(
            edges, ["high AS symbol"], group_symbol="min(low)", link_count="sum(links)"
        )
    )
    component_sizes = LookupTable(
        aggregate(members, ["group_symbol"], group_size="count(*)"), ["group_symbol"]
    )
    return project(
        component_sizes.join(members),
        "symbol",
        "group_symbol",
        "group_size",
        "link_count",
    )


def _build_unit_vectors(returns: DataFrame, threshold: float) -> DataFrame:
    """Build one sparse, L2-normalised vector per symbol, with at most one entry per calendar day.

    The entries after a vector's `decisive_date` have a norm below the threshold, so no symbol
    that starts later can be similar enough.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    series = Series.bounded(returns, ["symbol"], ["price_date"]).extend(
        energy="daily_return * daily_return"
    )
    df = series.running(spent=measures.total("energy")).rows()
    vectors = aggregate(
        extend(df, whole="sum(energy) OVER (PARTITION BY symbol)").filter("whole > 0"),
        ["symbol"],
        entries="collect_list(struct(xxhash64(price_date) AS day, daily_return / sqrt(whole) AS weight))",
        first_date="min(price_date)",
        decisive_date=f"max(IF(whole - spent + energy >= {threshold**2 - 1e-9!r}D * whole, price_date, NULL))",
    )
    eligible_vectors = vectors.filter(f"size(entries) >= {MIN_RETURNS}")
    return extend(eligible_vectors, days="entries.day", weights="entries.weight").drop(
        "entries"
    )


def _find_candidate_pairs(
    signatures: DataFrame, block_size: int, max_distance: int
) -> DataFrame:
    """Return the distinct pairs that share a bucket and have a Hamming distance of at most `max_distance`."""
    entries = project(
        signatures, "symbol", "signature", "posexplode(buckets) AS (table_no, bucket)"
    )

    # Salt oversized buckets into blocks; each pair of blocks forms a tile.
    block_counts = aggregate(
        entries, ["table_no", "bucket"], blocks=f"ceil(count(*) / {block_size})"
    )
    with_counts = LookupTable(
        block_counts.filter("blocks > 1"), ["table_no", "bucket"]
    ).join(entries, "left")
    salted = extend(with_counts, block="pmod(xxhash64(symbol), coalesce(blocks, 1))")
    tiles = _replicate_to_tiles(salted, "0L", "coalesce(blocks, 1) - 1")
    join_keys = ["table_no", "bucket", "tile_row", "tile_column"]
    left = project(
        tiles.filter("block = tile_row"),
        *join_keys,
        one="symbol",
        left_bits="signature",
    )
    right = project(
        tiles.filter("block = tile_column"),
        *join_keys,
        other="symbol",
        right_bits="signature",
    )
    distance = " + ".join(
        f"bit_count(left_bits[{word}] ^ right_bits[{word}])"
        for word in range(_SIGNATURE_BITS // 64)
    )
    is_candidate = (
        f"(tile_row != tile_column OR one < other) AND {distance} <= {max_distance}"
    )
    pairs = left.join(right.hint("merge"), join_keys).filter(is_candidate)
    return project(
        pairs, symbol_a="least(one, other)", symbol_b="greatest(one, other)"
    ).distinct()


def _tile_by_date_range(vectors: DataFrame, block_size: int) -> GroupedData:
    with_plan = vectors.join(
        F.broadcast(_plan_blocks(vectors, block_size)), "first_date"
    )
    with_block = extend(
        with_plan,
        block=f"(first_rank + pmod(xxhash64(symbol), seats)) DIV {block_size}",
    )
    return _replicate_to_tiles(with_block, "first_block", "last_block").groupBy(
        "tile_row", "tile_column"
    )


def _plan_blocks(vectors: DataFrame, block_size: int) -> DataFrame:
    """Allocate symbols to blocks by first date, and find the range of blocks to compare with each date.

    A vector occupies one slot in a block per chunk of days, so long histories produce more blocks rather
    than larger ones. The plan has one row per calendar day, regardless of the number of symbols.
    """
    slot_count = f"sum(ceil(size(days) / {_DAYS_PER_CHUNK}))"
    cohorts = sorted(
        aggregate(
            vectors, ["first_date"], seats=slot_count, reach="max(decisive_date)"
        ).collect()
    )
    dates = [cohort.first_date for cohort in cohorts]
    offsets = [0, *accumulate(cohort.seats for cohort in cohorts)]
    max_cutoff_dates = list(accumulate((cohort.reach for cohort in cohorts), max))
    plan = {
        "seats": [cohort.seats for cohort in cohorts],
        "first_rank": offsets[:-1],
        "first_block": [
            offsets[bisect_left(max_cutoff_dates, date)] // block_size for date in dates
        ],
        "last_block": [
            (offsets[bisect_right(dates, cohort.reach)] - 1) // block_size
            for cohort in cohorts
        ],
    }
    columns = {name: pa.array(values, pa.int64()) for name, values in plan.items()}
    return vectors.sparkSession.createDataFrame(
        pa.table({"first_date": pa.array(dates, pa.string()), **columns})
    )


def _replicate_to_tiles(
    vectors: DataFrame, first_block: str, last_block: str
) -> DataFrame:
    """Replicate each vector to the tiles that pair its block with each block in the given inclusive range."""
    copies = extend(vectors, partner=f"explode(sequence({first_block}, {last_block}))")
    return extend(
        copies, tile_row="least(block, partner)", tile_column="greatest(block, partner)"
    ).drop("partner")


def _iter_column_chunks(
    vectors: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Yield dense matrix chunks of bounded width, with one row per vector, along with the day of each column."""
    batches = {
        offset: vectors.slice(offset, _ROWS_PER_CHUNK)
        for offset in range(0, vectors.num_rows, _ROWS_PER_CHUNK)
    }
    days = pc.unique(
        pa.chunked_array(
            pc.unique(pc.list_flatten(batch["days"])) for batch in batches.values()
        )
    )
    columns = {
        offset: pc.index_in(pc.list_flatten(batch["days"]), days).to_numpy()
        for offset, batch in batches.items()
    }
    for start in range(0, len(days), _DAYS_PER_CHUNK):
        chunk_days = days[start : start + _DAYS_PER_CHUNK].to_pylist()
        matrix = np.zeros((vectors.num_rows, len(chunk_days)))
        for offset, batch in batches.items():
            if (
                in_chunk := (start <= columns[offset])
                & (columns[offset] < start + _DAYS_PER_CHUNK)
            ).any():
                rows = np.repeat(
                    offset + np.arange(batch.num_rows),
                    pc.list_value_length(batch["days"]).to_numpy(),
                )
                weights = pc.list_flatten(batch["weights"]).to_numpy()
                matrix[rows[in_chunk], columns[offset][in_chunk] - start] = weights[
                    in_chunk
                ]
        yield matrix, chunk_days


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], lsh: _LshParams, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Compute each symbol's bit-packed signature and its bucket in every hash table."""
    sampled_bits = np.random.default_rng(lsh.seed).integers(
        _SIGNATURE_BITS, size=(lsh.bits, lsh.tables)
    )

    @lru_cache(maxsize=16 * _DAYS_PER_CHUNK)
    def get_normals(day: int) -> np.ndarray:
        return np.random.default_rng([lsh.seed, day % 2**64]).standard_normal(
            _SIGNATURE_BITS, np.float32
        )

    for batch in batches:
        for chunk in (
            batch.slice(start, block_size)
            for start in range(0, batch.num_rows, block_size)
        ):
            sign_bits = (
                sum(
                    matrix @ np.stack([get_normals(day) for day in days])
                    for matrix, days in _iter_column_chunks(chunk)
                )
                > 0
            )
            signatures = np.packbits(sign_bits, axis=1).view(np.int64)
            buckets = sum(
                sign_bits[:, indices] * (1 << bit)
                for bit, indices in enumerate(sampled_bits)
            )
            yield pa.record_batch(
                {
                    "symbol": chunk["symbol"],
                    "signature": list(signatures),
                    "buckets": list(buckets),
                }
            )


def _iter_edges(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the similar pairs unique to this tile, one chunk of rows at a time."""
    blocks = tile["block"].to_numpy()
    row_block = tile["tile_row"][0]
    column_block = tile["tile_column"][0]
    left = np.flatnonzero(blocks == row_block.as_py())
    right = np.flatnonzero(blocks == column_block.as_py())
    similarities = np.zeros((len(left), len(right)))
    for matrix, _ in _iter_column_chunks(tile):
        # Skip all-zero rows: most days have data for only a few symbols with long histories.
        active = matrix.any(axis=1)
        rows = np.flatnonzero(active[left])
        columns = np.flatnonzero(active[right])
        right_matrix = matrix[right[columns]].T
        for row_chunk in np.split(
            rows, range(_ROWS_PER_CHUNK, len(rows), _ROWS_PER_CHUNK)
        ):
            similarities[np.ix_(row_chunk, columns)] += (
                matrix[left[row_chunk]] @ right_matrix
            )

    for offset in range(0, len(left), _ROWS_PER_CHUNK):
        is_similar = similarities[offset : offset + _ROWS_PER_CHUNK] >= threshold
        rows, columns = np.nonzero(
            np.triu(is_similar, offset + 1) if row_block == column_block else is_similar
        )
        yield left[offset + rows], right[columns]


def _build_spanning_forest(tile: pa.Table, threshold: float) -> pa.Table:
    """Run union-find within a tile, returning each non-isolated symbol's degree and its component's minimum symbol."""
    order = pc.sort_indices(tile["symbol"]).to_numpy()
    ranks = np.argsort(order)
    roots = np.arange(tile.num_rows)
    degrees = np.zeros(tile.num_rows, np.int64)
    for src_rows, dst_rows in _iter_edges(tile, threshold):
        src, dst = ranks[src_rows], ranks[dst_rows]
        degrees += np.bincount(np.concatenate([src, dst]), minlength=tile.num_rows)
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    symbols = tile["symbol"].take(order)
    connected = np.flatnonzero(degrees)
    return pa.table(
        {
            "high": symbols.take(connected),
            "low": symbols.take(roots[connected]),
            "links": degrees[connected],
        }
    )
