import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotewright.llm.jaccard import LSHForest, jaccard_join
from quotewright.llm.queries import similar_documents
from quotewright.llm.shingles import MinHasher
from tests.llm.brute_force import find_connected_component, build_similarity_graph
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import configured

CHAIN = generate_text(2, 400).split()
THRESHOLD_WORDS = generate_text(3, 55).split()
ROWS = [
    *EDGE_CASE_ROWS,
    # A cluster of near-duplicates that includes exact duplicates. Not every pair is similar.
    *(
        (100 + n, replace_words(generate_text(1, 110), *range(n, 110, 55 + n % 3 * 30)))
        for n in range(45)
    ),
    *((200 + n, generate_text(1, 110).replace(" ", "\n", n)) for n in range(12)),
    # A chain in which only adjacent documents are similar.
    *((300 + n, " ".join(CHAIN[10 * n : 10 * n + 110])) for n in range(25)),
    # Similarities exactly at the threshold (40/50) and just below it.
    (400, " ".join(THRESHOLD_WORDS[:44])),
    (401, " ".join(THRESHOLD_WORDS[:54])),
    (402, " ".join(THRESHOLD_WORDS[11:])),
    (500, "two words"),
    (501, " two  words"),
    (502, "words two"),
    (503, "again " * 9),
    (504, "again " * 90),
    (505, replace_words(EDGE_CASE_ROWS[4][1], 7, 59_000)),
]


def compute_expected_rows(rows):
    graph = build_similarity_graph([row[1] for row in rows])
    clusters = [
        [rows[member][0] for member in find_connected_component(index, graph)]
        for index in range(len(rows))
    ]
    return sort_rows(
        (row[0], None if None in ids else min(ids), len(ids), len(graph[index]))
        for index, (row, ids) in enumerate(zip(rows, clusters))
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_clusters_and_link_counts_match_brute_force(spark, crowded, rows):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        joined_df = jaccard_join(create_documents_df(spark, rows))
    assert collect_sorted_tuples(
        joined_df, "doc_id", "class_id", "class_size", "n_links"
    ) == compute_expected_rows(rows)
    assert joined_df.filter("kept != (doc_id <=> class_id)").isEmpty()


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    actual = collect_sorted_tuples(
        similar_documents(spark, sample_dir),
        "doc_id",
        "class_id",
        "class_size",
        "n_links",
    )
    assert actual == compute_expected_rows(rows)


def test_uses_shorter_prefixes_where_trie_is_sparse(spark):
    def build_signature(*labels):
        return b"".join(label.to_bytes(2) for label in labels)

    sparse = [build_signature(1, 1, 1, 1), build_signature(1, 2, 2, 2)]
    medium = [
        build_signature(2, 1, 1, 1),
        build_signature(2, 1, 2, 2),
        build_signature(2, 2, 1, 1),
    ]
    dense = [build_signature(3, 1, 1, n) for n in range(3)]
    items_df = spark.createDataFrame(
        list(enumerate([*sparse, *medium, *dense])), "item long, signature binary"
    )
    nodes = (
        LSHForest(trees=1, depth=4, shortest=1, roomy=2)
        .matched_nodes(items_df, longest=3)
        .orderBy("item")
        .collect()
    )
    buckets = [node.bucket for node in nodes]
    assert [node.matched for node in nodes] == [1, 1, 2, 2, 2, 3, 3, 3]
    assert [buckets.index(bucket) for bucket in buckets] == [0, 0, 2, 2, 4, 5, 5, 5]


def test_pairs_at_threshold_reach_target_recall():
    forest = LSHForest()
    prefix_len = forest.longest_prefix(0.8, 0.999)
    assert forest.recall(0.8, prefix_len) >= 0.999 > forest.recall(0.8, prefix_len + 1)
    full_texts = [generate_text(seed, 54) for seed in range(4_000)]
    truncated_texts = [text.rsplit(" ", 10)[0] for text in full_texts]
    hasher = MinHasher(5, forest.trees * forest.depth, 2)
    pairs = zip(
        *(
            hasher.sign(pa.array(texts)).field("signature").to_pylist()
            for texts in (full_texts, truncated_texts)
        )
    )
    prefixes = [
        slice(2 * forest.depth * tree, 2 * (forest.depth * tree + prefix_len))
        for tree in range(forest.trees)
    ]
    assert sum(
        any(left[p] == right[p] for p in prefixes) for left, right in pairs
    ) >= 0.998 * len(full_texts)


def test_rejects_unreachable_recall(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        jaccard_join(
            create_documents_df(spark, []), threshold=0.1, forest=LSHForest(trees=2)
        )
