from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from quotewright.llm.mixing import permute, plan_mix, allocate_capped_shares
from quotewright.llm.queries import alternating_weights, source_mix
from tests.llm.brute_force import split_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support import configured

# Each word encodes its document ID and its position in that document.
ROWS = [
    (
        n,
        " ".join(f"{n}:{position}" for position in range(n % 23)),
        None,
        "hot" if n < 150 else ["a", "b", "b", None][n % 4],
    )
    for n in range(200)
]
WEIGHTS = {"hot": 1, "a": 5, "b": 1, None: 0.2}


def test_excess_over_cap_is_redistributed():
    assert allocate_capped_shares(Fraction(100), [1, 2, 3, 0], [300, 36, 15, 9]) == [
        49,
        36,
        15,
        0,
    ]
    assert allocate_capped_shares(Fraction(10), [1, 1], [3, 0]) == [3, 0]
    with pytest.raises(ValueError, match="not negative"):
        allocate_capped_shares(Fraction(1), [-1], [1])


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_permute_returns_each_index_once(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).mean() > 0.7


def test_block_contents_match_reported_usage(spark):
    mix = plan_mix(
        create_documents_df(spark, ROWS), WEIGHTS, block_tokens=8, shard_blocks=32
    )
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    for row in usage:
        assert (
            row.taken
            == sum(
                word_counts[f"{row.doc_id}:{position}"] for position in range(row.size)
            )
            <= 3 * row.size
        )
        assert (
            row.target // row.source_size * row.size
            <= row.taken
            <= -(-row.target // row.source_size) * row.size
        )
    for source, target in {row.source: row.target for row in usage}.items():
        assert sum(
            len(block.tokens) for block in blocks if block.source == source
        ) == round(target)

    assert sorted(32 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.tokens) != 8 for block in blocks) <= 3 * len(WEIGHTS)
    hot_per_shard = Counter(block.shard for block in blocks if block.source == "hot")
    assert len(set(hot_per_shard.values())) > 2 and all(
        3 <= hot_per_shard[n] <= 22 for n in range(len(blocks) // 32)
    )

    doc_counts = Counter(row.doc_id for row in mix.whole_documents().collect())
    assert doc_counts == +Counter(
        {row.doc_id: word_counts[f"{row.doc_id}:{row.size // 2}"] for row in usage}
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_usage(num_partitions, seed):
        with configured(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            mix = plan_mix(
                create_documents_df(spark, ROWS).repartition(num_partitions),
                WEIGHTS,
                block_tokens=8,
                seed=seed,
            )
            return collect_sorted_tuples(mix.usage(), "doc_id", "taken")

    assert collect_usage(2, 0) == collect_usage(7, 0) != collect_usage(2, 1)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    docs_df = create_documents_df(spark, rows)
    sizes = [len(split_words(text)) for _, text, *_ in rows]
    # The two small sources are upsampled 3x, and the large one fills the remaining budget.
    sampled_counts = [
        3 * size if size < 1_000 else 3 * size - 2 * sum(sizes) for size in sizes
    ]
    expected = sort_rows(zip((row[0] for row in rows), sizes, sampled_counts))
    assert (
        collect_sorted_tuples(
            plan_mix(docs_df, alternating_weights(docs_df)).usage(),
            "doc_id",
            "size",
            "taken",
        )
        == expected
    )


def test_weights_alternate_by_code_point_with_null_last(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, "", None, source)
            for n, source in enumerate([None, "é", "s2", "s10", "Z"])
        ],
    )
    assert list(alternating_weights(docs_df).items()) == [
        ("Z", 1),
        ("s10", 2),
        ("s2", 3),
        ("é", 1),
        (None, 2),
    ]


def test_every_source_meets_its_target_on_sample_data(spark, sample_dir):
    usage = source_mix(spark, sample_dir).toPandas()
    source_totals = usage.groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "max")
    )
    assert (abs(source_totals.taken - source_totals.target) <= 0.5).all()
    assert source_totals.target.sum() == pytest.approx(usage["size"].sum())
    assert (usage.taken <= 3 * usage["size"]).all()
