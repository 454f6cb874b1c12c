import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotewright.llm.neighbours import build_index, search
from quotewright.llm.queries import nearest_neighbours
from tests.llm.corpus import with_conflicting_columns


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def recall(results, ids, vectors):
    """Verify every score and rank, then return recall@10 against the exact nearest neighbours."""
    hits = 0
    query_indices = np.flatnonzero(ids % 100 == 0)
    for query_index in query_indices:
        distances = dict(
            zip(ids.tolist(), np.linalg.norm(vectors - vectors[query_index], axis=1))
        )
        del distances[ids[query_index]]
        rows = sorted(
            (row for row in results if row.query_id == ids[query_index]),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-14
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    return hits / (10 * len(query_indices))


def test_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    results = nearest_neighbours(spark, sample_dir).collect()
    assert (
        recall(
            results,
            table["vec_id"].to_numpy(),
            np.array(table["embedding"].to_pylist()),
        )
        >= 0.95
    )


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).standard_normal((9_000, 48)).astype(np.float32)
    vectors[::3] = vectors[0]
    ids = np.arange(len(vectors))
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(vectors)})
    )
    results = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 100 = 0"),
        block_rows=40,
    ).collect()
    assert recall(results, ids, vectors.astype(float)) >= 0.95


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [1.0, 3.0]),
        (4, [1.0, -3.0]),
        (4, [1.0, -3.0]),
        (3, [1.0]),
    ]
    rows += [(2, [1.0, 3.0, 4.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = create_embeddings_df(spark, rows)
    result_df = search(
        build_index(embeddings_df, shard_rows=3),
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 3, 0.0),
        (0, 2, 4, 3.0),
        (0, 3, 5, 3.0),
        (0, 4, 2, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        search(
            build_index(create_embeddings_df(spark, rows)),
            create_embeddings_df(spark, [(0, [1.0, 2.0])]),
        ).collect()
        == []
    )


def test_search_without_queries_returns_no_rows(spark):
    assert (
        search(
            build_index(create_embeddings_df(spark, [(1, [1.0])])),
            create_embeddings_df(spark, []),
        ).collect()
        == []
    )
