"""Mix data sources according to target weights.

Each source's tokens are concatenated and packed into fixed-length blocks. The mix is a sequence of
shards with one slot per sampled block. Each shard randomly allocates its slots among the sources. A
source's n-th slot then gets the n-th block of a pseudorandom permutation, with a new permutation for
every pass over the source. Only sizes and indices are shuffled until the content is requested.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import aggregate, extend, join_on, project
from quotewright.llm.groups import materialize
from quotewright.llm.texts import ROW_KEY, concat_ranges
from quotewright.settings import SHUFFLE_PARTITIONS

MAX_SOURCES = 100_000

WORDS = r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)"

_FEISTEL_STEPS = 6


@dataclass(frozen=True)
class Mix:
    """A mixing plan for `docs`, tokenized by the SQL array expression `tokens`.

    `placed` holds each row's position in its source's token stream. `pieces` is the manifest: each row maps
    `length` tokens of document `row_key`, beginning at token `start`, to `offset` in block (`shard`, `slot`).
    """

    docs: DataFrame
    tokens: str
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, sampled token count (`taken`) and `source`."""
        join_keys = ["row_key", "number", "position", "size"]
        usage_df = self.placed.join(
            aggregate(self.pieces, join_keys, taken="sum(length)"), join_keys, "left"
        )
        return project(
            usage_df,
            "row_key.id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Assemble the packed blocks, returning `source` and `tokens` for each `shard` and `slot`."""
        columns = "shard, slot, source, offset, start, length"
        doc_pieces_df = aggregate(
            self.pieces, ["row_key"], pieces=f"collect_list(struct({columns}))"
        )
        slice_expr = "p -> struct(p.shard, p.slot, p.source, p.offset, slice(tokens, p.start + 1, p.length) AS tokens)"
        tokens_df = project(
            self.docs, row_key=ROW_KEY, tokens=self.tokens
        ).dropDuplicates(["row_key"])
        slices_df = project(
            tokens_df.join(doc_pieces_df, "row_key"),
            f"inline(transform(pieces, {slice_expr}))",
        )
        concat_expr = "flatten(sort_array(collect_list(struct(offset, tokens))).tokens)"
        return aggregate(slices_df, ["shard", "slot", "source"], tokens=concat_expr)

    def whole_documents(self) -> DataFrame:
        """Return the mix as whole rows with all columns, emitting a row each time its middle token is sampled."""
        midpoints_df = self.pieces.filter(
            "start <= size DIV 2 AND size DIV 2 < start + length"
        )
        key_expr = "CAST(struct({}, source) AS struct<row: struct<id: bigint, hash: bigint>, source: string>) AS origin"
        repeats_df = aggregate(
            midpoints_df, [key_expr.format("row_key")], repeats="count(*)"
        )
        keyed_df = project(self.docs, key_expr.format(ROW_KEY), whole="struct(*)")
        sampled_df = keyed_df.dropDuplicates(["origin"]).join(repeats_df, "origin")
        return project(sampled_df, "whole", "explode(sequence(1, repeats))").select(
            "whole.*"
        )


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return distinct sources sorted by code point, nulls last. Raise ValueError if there are more than MAX_SOURCES."""
    rows = (
        docs.select("source")
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return [source for (source,) in rows]


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    tokens: str = WORDS,
    scale: float = 1.0,
    max_passes: int = 3,
    block_tokens: int = 512,
    shard_blocks: int = 4_096,
    seed: int = 0,
) -> Mix:
    """Allocate `scale` times the total token count across sources by weight, with at most `max_passes` passes each.

    Each source contributes exactly its target, rounded to a whole token, so its last block and last slot
    may be partial. The result is deterministic for a given input and seed, regardless of partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. Rows with null tokens
    have size 0 and are not sampled. Long documents span multiple blocks; duplicate rows count separately.
    """
    spark = docs.sparkSession
    sizes_df = materialize(
        project(
            docs,
            "source",
            row_key=ROW_KEY,
            size=f"bigint(coalesce(array_size({tokens}), 0))",
        )
    )
    names = list_sources(sizes_df)
    tokens_by_source = dict(sizes_df.groupBy("source").sum("size").collect())
    sizes = [tokens_by_source[name] for name in names]
    limits = [max_passes * size for size in sizes]
    targets = allocate_capped_shares(
        Fraction(scale) * sum(sizes), [weights.get(name, 0) for name in names], limits
    )
    sources = {
        "source": pa.array(names, pa.string()),
        "number": np.arange(len(names)),
        "source_size": np.array(sizes, np.int64),
        "target": np.array(targets, float),
    }
    sources_df = F.broadcast(spark.createDataFrame(pa.table(sources)))
    positions_df = materialize(
        _with_token_positions(
            join_on(sizes_df, sources_df, ["source"], "inner", equals="<=>")
        )
    )

    target_tokens = np.array([round(target) for target in targets], np.int64)
    layout = _ShardLayout(
        sources["source_size"], target_tokens, block_tokens, shard_blocks, seed
    )
    shards_df = spark.range(
        layout.n_shards,
        numPartitions=max(min(layout.n_shards, SHUFFLE_PARTITIONS.of(spark)), 1),
    )
    slots_df = shards_df.mapInArrow(
        layout.fill,
        "shard bigint, slot bigint, number bigint, block bigint, filled bigint",
    )
    # Force a sort-merge join: the optimizer estimates the slot count from the shard count and could broadcast them.
    return Mix(
        docs,
        tokens,
        positions_df,
        _build_manifest(positions_df, slots_df.hint("merge"), block_tokens),
    )


def allocate_capped_shares(
    total: Fraction, weights: list[float], limits: list[int]
) -> list[Fraction]:
    """Split `total` in proportion to the weights, capping each share at its limit and redistributing the excess."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    exact_weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(exact_weights)
    remaining_weight = sum(exact_weights)
    for index in sorted(
        (i for i, w in enumerate(exact_weights) if w),
        key=lambda i: limits[i] / exact_weights[i],
    ):
        shares[index] = min(
            total * exact_weights[index] / remaining_weight, Fraction(limits[index])
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return shares


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of range(size) defined by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for step in range(_FEISTEL_STEPS):
            left, right = right, left ^ (
                _splitmix64(_splitmix64(keys[pending] + step) + right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _with_token_positions(df: DataFrame) -> DataFrame:
    """Add `position`, the offset of each row's first token within its source, with rows ordered by hash.

    The running sum is computed within hash ranges and then across them, so no task processes an entire source.
    """
    bucket_bits = (8 * SHUFFLE_PARTITIONS.of(df.sparkSession)).bit_length()
    df = extend(df, stretch=f"shiftright(xxhash64(row_key), {64 - bucket_bits})")
    offsets_df = project(
        aggregate(df, ["number", "stretch"], size="sum(size)"),
        "number",
        "stretch",
        earlier="sum(size) OVER (PARTITION BY number ORDER BY stretch) - size",
    )
    window = "PARTITION BY number, stretch ORDER BY xxhash64(row_key), row_key, size ROWS UNBOUNDED PRECEDING"
    result = extend(
        df.join(offsets_df, ["number", "stretch"]),
        position=f"earlier + sum(size) OVER ({window}) - size",
    )
    return result.drop("stretch", "earlier")


def _build_manifest(
    positions_df: DataFrame, slots_df: DataFrame, block_tokens: int
) -> DataFrame:
    blocks_expr = f"explode(sequence(position DIV {block_tokens}, (position + size - 1) DIV {block_tokens}))"
    sampled_df = extend(positions_df.filter("size > 0"), block=blocks_expr).join(
        slots_df, ["number", "block"]
    )
    start_expr = f"greatest(position, block * {block_tokens})"
    pieces_df = extend(
        sampled_df,
        start=f"{start_expr} - position",
        offset=f"{start_expr} - block * {block_tokens}",
        length=f"least(position + size, block * {block_tokens} + filled) - {start_expr}",
    )
    return pieces_df.filter("length > 0").drop("source_size", "target", "filled")


class _ShardLayout:
    """Derives each shard's slot assignments from the seed, so shards can be computed independently."""

    def __init__(
        self,
        sizes: np.ndarray,
        wanted: np.ndarray,
        block_tokens: int,
        shard_blocks: int,
        seed: int,
    ):
        self.sizes, self.wanted = sizes, wanted
        self.block_tokens = block_tokens
        self.shard_blocks = shard_blocks
        self.seed = seed
        self.blocks = -(-sizes // block_tokens)
        passes, remainder = np.divmod(wanted, np.maximum(sizes, 1))
        self.quotas = passes * self.blocks + -(-remainder // block_tokens)
        self.n_shards = -(-int(self.quotas.sum()) // shard_blocks)

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self._slots, batch["id"].to_pylist())

    def _slots(self, shard: int) -> pa.RecordBatch:
        offsets, counts = self._counts(shard)
        source_ids = np.repeat(np.arange(len(counts)), counts)
        size = self.sizes[source_ids]
        passes, index_in_pass = np.divmod(
            concat_ranges(offsets, counts), self.blocks[source_ids]
        )
        # Keep a source's partial block last in each pass, so the tokens consumed can be derived from the index.
        is_full = index_in_pass < size // self.block_tokens
        keys = _splitmix64(
            _splitmix64((source_ids << 32 | passes).astype(np.uint64)) + self.seed
        )
        block_ids = index_in_pass.copy()
        block_ids[is_full] = permute(
            index_in_pass[is_full], size[is_full] // self.block_tokens, keys[is_full]
        )
        remaining_tokens = (
            np.minimum(size, self.wanted[source_ids] - passes * size)
            - index_in_pass * self.block_tokens
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source_ids), shard),
                "slot": np.random.default_rng([self.seed, shard, shard]).permutation(
                    len(source_ids)
                ),
                "number": source_ids,
                "block": block_ids,
                "filled": np.minimum(remaining_tokens, self.block_tokens),
            }
        )

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot counts before and within the given shard.

        Repeatedly bisects the shard range, sampling the lower half's counts from a multinomial distribution.
        Any excess over a source's quota is resampled, so quotas are met exactly.
        """
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        low, high = 0, self.n_shards
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower = np.zeros_like(counts)
            while missing := (middle - low) * self.shard_blocks - lower.sum():
                lower = np.minimum(
                    lower
                    + rng.multinomial(
                        missing, (counts - lower) / (counts - lower).sum()
                    ),
                    counts,
                )
            if shard < middle:
                high, counts = middle, lower
            else:
                low = middle
                offsets = offsets + lower
                counts = counts - lower
        return offsets, counts
