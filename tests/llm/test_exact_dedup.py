import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from quotewright.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from quotewright.llm.queries import exact_copies
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

LONG_TEXT = generate_text(1, 900)
ROWS = [
    *(row for row in EDGE_CASE_ROWS if row[0] != 9005),
    *((n, "many  copies") for n in range(100, 130)),
    (1, LONG_TEXT),
    (2, LONG_TEXT.replace(" ", "\r\n")),
    (3, LONG_TEXT.replace(" ", "\x0b\x0c")),
    (4, replace_words(LONG_TEXT, 450)),
    (5, "many\N{NO-BREAK SPACE}copies"),
    (6, "Many copies"),
    (7, "ab" * 40),
    (8, "ab" * 48),
    (None, "many copies "),
]


def compute_expected_rows(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id or 0)
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((*sort_key, doc_id))
    return sort_rows(
        (
            member[-1],
            min(members)[-1],
            len(members),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


@pytest.mark.parametrize(
    ("rows", "options"),
    [
        (ROWS + EDGE_CASE_ROWS[4:5], {}),
        (ROWS, {"min_chunk": 2, "fingerprint_bits": 1}),
        ([], {}),
    ],
    ids=["odd", "colliding fingerprints", "empty"],
)
def test_groups_duplicates_by_normalized_text(spark, crowded, rows, options):
    actual_df = find_exact_duplicates(create_documents_df(spark, rows), **options)
    assert collect_sorted_tuples(
        actual_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == compute_expected_rows(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (row[0],) for row in compute_expected_rows(ROWS) if row[3]
    )


def test_chunks_have_bounded_size_and_are_stable_after_insertion(spark):
    text = generate_text(2, 5_000).replace(" ", "")
    docs_df = create_documents_df(
        spark, [(1, text), (2, "inserted" + text), (3, "x" * 5_000)]
    )
    before, after, uniform = (
        row[0]
        for row in docs_df.orderBy("doc_id")
        .selectExpr(split_into_chunks("text", 64))
        .collect()
    )
    assert "".join(before).encode("latin-1") == text.encode()
    assert all(64 <= len(chunk) <= 512 for chunk in before[:-1] + uniform[:-1])
    assert len(set(after) - set(before)) <= 5 < len(before) / 10


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(DUPLICATE_GROUPS_SQL).fetchall()
    assert collect_sorted_tuples(exact_copies(spark, sample_dir), "*") == sort_rows(
        expected
    )
