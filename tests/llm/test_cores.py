import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from quotewright.llm import near_copies
from quotewright.llm.cores import CoreRule
from quotewright.llm.jaccard import jaccard_join
from quotewright.settings import BROADCAST_BYTES
from tests.llm.brute_force import build_similarity_graph
from tests.llm.corpus import (
    replace_words,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.llm.test_jaccard import ROWS, compute_expected_rows
from tests.support import configured


def generate_near_duplicates(
    seed: int, num_texts: int, num_words: int, max_edits: int
) -> list[str]:
    rng = random.Random(seed)
    text = generate_text(seed, num_words)
    return [
        replace_words(text, *rng.sample(range(num_words), rng.randint(1, max_edits)))
        for _ in range(num_texts)
    ]


@pytest.fixture
def tile_rows(monkeypatch) -> list[list[int]]:
    """Record the number of texts assigned to each tile, with one list per join."""
    counts, original_tiles = [], near_copies._tiles

    def record_tile_counts(*dfs):
        tiled_df = original_tiles(*dfs)
        counts.append(
            [row["count"] for row in tiled_df.groupBy("low", "high").count().collect()]
        )
        return tiled_df

    monkeypatch.setattr(near_copies, "_tiles", record_tile_counts)
    return counts


@pytest.mark.parametrize("seed", range(10))
def test_core_is_clique_when_counting_links(seed):
    texts = generate_near_duplicates(seed, 80, 100 + 10 * seed, 5)
    core = set(
        np.flatnonzero(
            CoreRule(5, 0.8, True).admits(
                pa.array(texts[: 1 + seed % 5]), pa.array(texts)
            )
        )
    )
    graph = build_similarity_graph(texts)
    assert len(core) < len(texts)
    assert all(core - {member} <= graph[member] for member in core)


def test_core_is_center_and_its_neighbors_when_not_counting_links():
    texts = generate_near_duplicates(0, 80, 150, 4)
    core = np.flatnonzero(
        CoreRule(5, 0.8, False).admits(pa.array(texts[:1]), pa.array(texts))
    )
    assert set(core) == {0} | build_similarity_graph(texts)[0]


def test_core_rule_unpickles_without_library_installed(tmp_path):
    pickled_rule = cloudpickle.dumps(CoreRule(5, 0.8, True))
    unpickle_script = "import pickle, sys; sys.modules['quotewright'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_rule,
        cwd=tmp_path,
        check=True,
    )


def test_dense_cluster_is_fully_connected_without_tiling(spark, crowded, tile_rows):
    rows = list(enumerate(generate_near_duplicates(1, 400, 500, 2)))
    joined_df = jaccard_join(create_documents_df(spark, rows))
    assert (
        collect_sorted_tuples(joined_df, "class_id", "class_size", "n_links")
        == [(0, 400, 399)] * 400
    )
    assert tile_rows == [[]]


def test_larger_sparse_cluster_increases_tile_count_not_tile_size(
    spark, crowded, tile_rows
):
    for cluster_size in (100, 600):
        rows = list(enumerate(generate_near_duplicates(3, cluster_size, 100, 4)))
        with configured(spark, {near_copies.BLOCK_LOAD.key: 80_000}):
            joined_df = jaccard_join(create_documents_df(spark, rows), recall=1 - 1e-7)
        assert collect_sorted_tuples(
            joined_df, "doc_id", "class_id", "class_size", "n_links"
        ) == compute_expected_rows(rows)
    small_cluster_tile_sizes, large_cluster_tile_sizes = tile_rows
    assert len(large_cluster_tile_sizes) > 6 * len(small_cluster_tile_sizes)
    assert max(large_cluster_tile_sizes) < 2 * max(small_cluster_tile_sizes)


def test_preserves_links_between_core_and_non_core_texts(spark, crowded):
    rows = list(
        enumerate(
            generate_near_duplicates(2, 120, 200, 5)
            + generate_near_duplicates(2, 20, 200, 5)
        )
    )
    with configured(
        spark,
        {BROADCAST_BYTES.key: 0, "spark.sql.execution.arrow.maxRecordsPerBatch": 3},
    ):
        joined_df = jaccard_join(create_documents_df(spark, rows))
    assert collect_sorted_tuples(
        joined_df, "doc_id", "class_id", "class_size", "n_links"
    ) == compute_expected_rows(rows)


def test_clusters_are_unchanged_when_not_counting_links(spark, crowded):
    joined_df = jaccard_join(create_documents_df(spark, ROWS), count_links=False)
    expected = sort_rows((*row[:3], None) for row in compute_expected_rows(ROWS))
    assert (
        collect_sorted_tuples(joined_df, "doc_id", "class_id", "class_size", "n_links")
        == expected
    )
