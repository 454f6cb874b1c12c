from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from quotewright.llm.groups import materialize
from quotewright.llm.texts import filter_by_row_keys, keyed_texts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import get_query_plan

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n, 120), "en", "web") for n in range(20)),
    (20, generate_text(0, 120) + "\n", "en", "web"),
    (21, generate_text(1, 120), "en", None),
    (22, replace_words(generate_text(2, 120), 60), "en", "web"),
]


def test_each_stage_processes_previous_stage_output(spark, expected_ids):
    docs_df, id_counts = create_documents_df(spark, ROWS), {}
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_columns, docs_df = docs_df.columns, materialize(stage(spark, docs_df, ""))
        assert docs_df.columns == input_columns
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())

    assert id_counts["language_id"] == Counter([*range(23), 9005, 9006, 9006, None])
    assert id_counts["language_id"] - id_counts["exact_dedup"] == Counter([0, 21, 9006])
    assert id_counts["exact_dedup"] - id_counts["jaccard_join"] == Counter([22])
    # The single long book contains nearly all the words, so every other document is upsampled to the limit.
    assert all(
        id_counts["source_mix"][doc_id] == 3
        for doc_id in id_counts["jaccard_join"]
        if doc_id != 9005
    )
    expected = sort_rows(
        (row.doc_id, expected_ids(row.text)) for row in docs_df.collect()
    )
    assert (
        collect_sorted_tuples(tokenize(spark, docs_df, ""), "doc_id", "ids") == expected
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_filter_by_row_keys_shuffles_each_side_once(spark, crowded):
    docs_df = materialize(create_documents_df(spark, ROWS))
    assert (
        get_query_plan(
            filter_by_row_keys(docs_df, materialize(keyed_texts(docs_df)))
        ).count("Exchange")
        == 2
    )
