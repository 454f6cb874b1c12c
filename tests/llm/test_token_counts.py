import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotewright.llm.groups import materialize
from quotewright.llm.queries import redacted_token_counts
from quotewright.llm.token_counts import apply_edits, build_trees
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

EDITS_SCHEMA = "doc_id long, text string, edits array<struct<start: long, end: long, replacement: string>>"


def _generate_random_text(rng, length):
    return "".join(rng.choices("'''   \n\nstrevld19é語.", k=length))


def _generate_random_edits(rng, text):
    offsets = sorted(
        rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(1, 4)))
    )
    spans = [
        (start, rng.choice([start, end]))
        for start, end in zip(offsets[::2], [*offsets[1::2], len(text)])
    ]
    return [
        (start, end, _generate_random_text(rng, rng.choice([0, 1, 2, 3, 60])))
        for start, end in spans
    ]


def _apply_edits(text, edits):
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return text


@pytest.mark.parametrize("leaf_pieces", [1, 4])
def test_counts_stay_correct_across_successive_edits(
    spark, vocabulary, expected_ids, leaf_pieces
):
    rng = random.Random(leaf_pieces)
    texts = {
        doc_id: _generate_random_text(rng, rng.choice([0, 1, 5, 30, 120]))
        for doc_id in range(600)
    }
    trees_df = build_trees(
        create_documents_df(spark, list(texts.items())), vocabulary, leaf_pieces
    )
    for _ in range(3):
        edit_rows = [
            (doc_id, text, _generate_random_edits(rng, text))
            for doc_id, text in texts.items()
            if rng.random() < 0.9
        ]
        trees_df = materialize(
            apply_edits(
                trees_df,
                spark.createDataFrame(edit_rows, EDITS_SCHEMA),
                vocabulary,
                leaf_pieces,
            )
        )
        edited_texts = {
            doc_id: _apply_edits(text, edits) for doc_id, text, edits in edit_rows
        }
        texts |= edited_texts
        for row in trees_df.collect():
            node_sums = np.reshape(row.tree, (-1, 2))
            assert row.edited_text == edited_texts.get(row.doc_id)
            assert node_sums[1].tolist() == [len(texts[row.doc_id]), row.n_tokens]
            assert row.n_tokens == len(expected_ids(texts[row.doc_id]))
            assert (
                node_sums[1 : len(node_sums) // 2] == node_sums[2::2] + node_sums[3::2]
            ).all()


def test_small_edit_to_long_text_reencodes_few_characters(
    spark, vocabulary, expected_ids
):
    text = generate_text(1, 50_000)
    edits = [(100_000, 100_003, " new words ")]
    trees_df = build_trees(create_documents_df(spark, [(1, text)]), vocabulary)
    [row] = apply_edits(
        trees_df, spark.createDataFrame([(1, text, edits)], EDITS_SCHEMA), vocabulary
    ).collect()
    assert row.n_tokens == len(expected_ids(_apply_edits(text, edits)))
    assert 0 < row.reencoded_chars < 500


def test_handles_edge_case_rows_and_edits(spark, vocabulary, expected_ids):
    duplicate_text = "a row that comes twice"
    edit_rows = [
        (9001, None, [(5, 9, "late")]),
        (9002, "", None),
        (9003, "not the text that was counted", [(0, 1, "x")]),
        (
            9004,
            "12 + 30 = 42",
            [(3, 8, None), (-4, 5, "1"), (None, 2, "x"), None, (11, 2, "0")],
        ),
        (9006, duplicate_text, [(0, 1, "one")]),
        (9006, duplicate_text, [(0, 1, "one"), (17, 99, "again")]),
        (None, "a row without an id 🙂", [(20, 21, "!")]),
    ]
    edited_texts = {9001: "late", 9004: "1= 402", 9006: "one row that comes again"}
    trees_df = with_conflicting_columns(
        build_trees(create_documents_df(spark, EDGE_CASE_ROWS), vocabulary).selectExpr(
            "struct(*) AS own"
        )
    )
    edits_df = with_conflicting_columns(spark.createDataFrame(edit_rows, EDITS_SCHEMA))
    result_df = apply_edits(
        trees_df.select("own.*", "size", "key"), edits_df, vocabulary
    )
    expected = [
        (
            doc_id,
            len(expected_ids(text)),
            len(
                expected_ids(edited_texts.get(doc_id, text and text.replace("🙂", "!")))
            ),
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_tokens_before", "n_tokens"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    trees_df = build_trees(create_documents_df(spark, []), vocabulary)
    assert (
        apply_edits(
            trees_df, spark.createDataFrame([], EDITS_SCHEMA), vocabulary
        ).collect()
        == []
    )


def test_counts_before_and_after_redaction_on_sample_data(
    spark, sample_dir, expected_ids
):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = redacted_token_counts(spark, sample_dir).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        doc_id: len(expected_ids(text)) for doc_id, text in texts.items()
    }
    assert all(row.n_tokens_redacted == row.n_tokens for row in rows if not row.n_edits)
    redactions = {
        doc_id: re.subn("AKIA[A-Z0-9]{16,}", "<ACCESS>", text)
        for doc_id, text in texts.items()
    }
    access_key_only_rows = [
        row for row in rows if row.n_edits == redactions[row.doc_id][1] > 0
    ]
    assert any(row.n_edits for row in rows)
    assert all(
        row.n_tokens_redacted == len(expected_ids(redactions[row.doc_id][0]))
        for row in access_key_only_rows
    )
