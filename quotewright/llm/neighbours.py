"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by the ordered list of its nearest pivots and added to the inverted file of
each one. Nearby vectors have similar pivot permutations, so a search ranks candidates by Spearman's
footrule distance between permutations and then reranks the top candidates by exact distance.

The index is hash-partitioned by id into shards of bounded size, so hot pivots and duplicate vectors
do not cause task skew. Each block of queries is searched against every shard.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotewright.functions.columns import extend, project
from quotewright.llm.groups import materialize
from quotewright.llm.texts import lengths_to_bounds, concat_ranges

_SHARD_SCHEMA = "shard bigint, ids array<bigint>, vectors array<double>, file_sizes array<int>, postings array<int>"
_RESULT_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"})

# Number of candidates scored per requested neighbour in the first reranking step.
_FIRST_STEP = 8


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots, the permutation prefix length, and the materialized shards with their inverted files."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    n_shards: int


def build_index(
    embeddings: DataFrame,
    n_pivots: int = 2_048,
    prefix: int = 128,
    shard_rows: int = 4_096,
) -> PermutationIndex:
    """Index every valid `embedding` by its `vec_id`, sampling at most `n_pivots` of them as pivots.

    Rows with a null id are dropped, as are vectors that are null, all zeros, or contain a null or
    non-finite component. Shorter vectors are zero-padded.
    """
    vectors = _filter_valid_embeddings(embeddings)
    [(n_rows, dimension)] = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).collect()
    candidates = extend(vectors, draw="xxhash64(vec_id) / pow(2, 64) + 0.5").filter(
        f"draw * {n_rows} <= {2 * n_pivots + 64}"
    )
    sample = candidates.orderBy("draw", "vector").limit(n_pivots).toArrow()
    pivots = (
        np.unique(_to_matrix(sample["vector"], dimension), axis=0)
        if len(sample)
        else np.zeros((1, dimension))
    )
    prefix = min(prefix, len(pivots))

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        matrix = _to_matrix(rows["vector"], dimension)
        pivot_ids = _nearest_pivots(matrix, pivots, prefix).ravel()
        # A posting is encoded as row * prefix + position: the vector's row and the pivot's position in its permutation.
        shard = {
            "shard": rows["shard"][0].as_py(),
            "ids": rows["vec_id"].to_numpy(),
            "vectors": matrix.ravel(),
            "file_sizes": np.bincount(pivot_ids, minlength=len(pivots)).astype(
                np.int32
            ),
            "postings": np.argsort(pivot_ids, kind="stable").astype(np.int32),
        }
        return pa.Table.from_pylist([shard])

    n_shards = max(-(-n_rows // shard_rows), 1)
    sharded = extend(vectors, shard=f"pmod(xxhash64(vec_id, 'shard'), {n_shards})")
    return PermutationIndex(
        pivots,
        prefix,
        materialize(sharded.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)),
        n_shards,
    )


def search(
    index: PermutationIndex, queries: DataFrame, k: int = 10, block_rows: int = 1_024
) -> DataFrame:
    """Return the `k` approximate nearest neighbours of each valid query (all, if fewer), excluding its own id.

    Output columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the exact Euclidean distance. Ties
    are broken by the smaller id. Duplicate rows count once, and an id with several vectors is scored by the
    nearest one. The reranking depth is adaptive: it doubles until a full step no longer improves the top `k`.
    """
    pivots, prefix = index.pivots, index.prefix

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard):
            return _RESULT_SCHEMA.empty_table()
        inverted_files = _InvertedFiles(shard, prefix)
        matrix = _to_matrix(query_block["vector"], pivots.shape[1])
        permutations = _nearest_pivots(matrix[:, : pivots.shape[1]], pivots, prefix)
        results = [
            {"query_id": query_id, "vec_id": vec_id, "score": score}
            for query_id, vector, permutation in zip(
                query_block["vec_id"].to_pylist(), matrix, permutations, strict=True
            )
            for vec_id, score in inverted_files.rerank(
                vector, inverted_files.rank(permutation, query_id), k
            )
        ]
        return pa.Table.from_pylist(results, _RESULT_SCHEMA)

    valid_queries = materialize(_filter_valid_embeddings(queries).distinct())
    n_blocks = max(-(-valid_queries.count() // block_rows), 1)
    shards = extend(index.shards, block=f"explode(sequence(0L, {n_blocks - 1}))")
    query_blocks = extend(valid_queries, block=f"pmod(xxhash64(vec_id), {n_blocks})")
    query_blocks = extend(
        query_blocks, shard=f"explode(sequence(0L, {index.n_shards - 1}))"
    )
    cogrouped = shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    ranked = extend(
        shard_results,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)",
    )
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


class _InvertedFiles:
    def __init__(self, shard: pa.Table, prefix: int):
        self.ids, vectors, self.sizes, postings = (
            shard[name][0].values.to_numpy()
            for name in ("ids", "vectors", "file_sizes", "postings")
        )
        self.vectors = vectors.reshape(len(self.ids), -1)
        self.starts = lengths_to_bounds(self.sizes)
        self.rows, self.places = np.divmod(postings, prefix)
        self.prefix = prefix

    def rank(self, permutation: np.ndarray, query_id: int) -> np.ndarray:
        """Return row indices sorted by footrule distance. A pivot missing from a permutation gets position `prefix`."""
        posting_indices = concat_ranges(
            self.starts[permutation], self.sizes[permutation]
        )
        max_positions = np.maximum(
            self.places[posting_indices],
            np.repeat(np.arange(self.prefix), self.sizes[permutation]),
        )
        overlap_scores = np.bincount(
            self.rows[posting_indices], self.prefix - max_positions, len(self.ids)
        )
        ranking = np.argsort(
            self.prefix * (self.prefix + 1) - 2 * overlap_scores, kind="stable"
        )
        return ranking[self.ids[ranking] != query_id]

    def rerank(
        self, vector: np.ndarray, ranking: np.ndarray, k: int
    ) -> list[tuple[int, float]]:
        head, tail = np.split(vector, [self.vectors.shape[1]])
        distances, top_k = np.empty(0), np.empty(0, int)
        while (n_scored := len(distances)) < len(ranking):
            rows = ranking[n_scored : max(2 * n_scored, _FIRST_STEP * k)]
            distances = np.append(
                distances,
                np.sqrt(((self.vectors[rows] - head) ** 2).sum(axis=1) + tail @ tail),
            )
            ids = self.ids[ranking[: len(distances)]]
            by_distance = np.lexsort((ids, distances))
            top_k = by_distance[
                np.sort(np.unique(ids[by_distance], return_index=True)[1])[:k]
            ]
            if top_k.max() < n_scored:
                break
        return list(
            zip(
                self.ids[ranking[top_k]].tolist(),
                distances[top_k].tolist(),
                strict=True,
            )
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = project(
        embeddings, vec_id="bigint(vec_id)", vector="CAST(embedding AS array<double>)"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to at least `dimension` columns."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _nearest_pivots(matrix: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    squared_norms = (pivots**2).sum(axis=1)
    permutations = []
    for chunk in np.array_split(matrix, len(matrix) // 256 + 1):
        distances = squared_norms - 2 * chunk @ pivots.T
        nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        permutations.append(
            np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(permutations)
