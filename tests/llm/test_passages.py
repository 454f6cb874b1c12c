import re
from collections import defaultdict
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import pytest

from quotewright.llm.passages import (
    find_candidate_units,
    remove_repeated_passages,
    sketch_texts,
    tune_bands,
    find_verbatim_runs,
)
from quotewright.llm.shingles import MinHasher
from tests.llm.brute_force import (
    find_connected_component,
    build_similarity_graph,
    split_words,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    sort_rows,
    generate_text,
)

PASSAGE = generate_text(1, 70)
PARAGRAPH = generate_text(2, 90)
LONG = generate_text(3, 300).split()
ROWS = [
    *EDGE_CASE_ROWS,
    # The same passage embedded in the paragraphs of many documents, and split across lines in one.
    *(
        (
            100 + n,
            f"{generate_text(100 + n, 80)} {PASSAGE} {generate_text(200 + n, n)}\n{generate_text(300 + n, 60)}",
        )
        for n in range(12)
    ),
    (120, PASSAGE.replace(" ", "\n", 3)),
    # Near-duplicate paragraphs that share no 50-word run, plus one below the similarity threshold.
    (200, f"{generate_text(4, 9)}\n{PARAGRAPH}\n{generate_text(5, 9)}"),
    (
        201,
        f"{generate_text(6, 9)}\n{replace_words(PARAGRAPH, 45)}\n{generate_text(7, 9)}",
    ),
    (202, replace_words(PARAGRAPH, 20, 45, 89)),
    (203, replace_words(PARAGRAPH, 10, 30, 60, 80)),
    # Runs at and just below the minimum length, and overlapping excerpts of a text with an exact duplicate.
    (300, " ".join(LONG)),
    (301, " ".join(LONG)),
    (302, f"{generate_text(8, 40)} {' '.join(LONG[100:150])} {generate_text(9, 40)}"),
    (303, f"{generate_text(10, 40)} {' '.join(LONG[100:149])} {generate_text(11, 40)}"),
    (299, f"{generate_text(12, 40)} {' '.join(LONG[130:200])}"),
    (400, f"{generate_text(13, 60)}\n{generate_text(13, 60)}"),
    *[(401, generate_text(14, 60))] * 2,
    (None, generate_text(14, 60)),
    (402, "again " * 200),
    (403, "and " + "again " * 60),
]


def compute_expected_rows(rows):
    texts = [row[1] or "" for row in rows]
    doc_ids = [float("inf") if row[0] is None else row[0] for row in rows]
    groups = defaultdict(list)
    for index, text in enumerate(texts):
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        for first, last in zip(words, words[49:]):
            groups[b" ".join(split_words(text[first.start() : last.end()]))].append(
                (index, first.start(), last.end())
            )
    lines = [
        (i, line) for i, text in enumerate(texts) for line in re.finditer(".+\n?", text)
    ]
    lines = [(index, line) for index, line in lines if len(split_words(line[0])) >= 50]
    graph = build_similarity_graph([line[0] for _, line in lines])
    for node, (index, line) in enumerate(lines):
        groups[min(find_connected_component(node, graph))].append((index, *line.span()))

    removed = defaultdict(set)
    repeated = defaultdict(set)
    for occurrences in groups.values():
        group_doc_ids = {doc_ids[index] for index, *_ in occurrences}
        for index, start, end in occurrences if len(group_doc_ids) > 1 else []:
            repeated[index].update(range(start, end))
            removed[index].update(
                range(start, end) if doc_ids[index] > min(group_doc_ids) else []
            )
    for index, text in enumerate(texts):
        runs = [
            [offset for _, offset in run]
            for _, run in groupby(
                enumerate(sorted(removed[index])), lambda p: p[1] - p[0]
            )
        ]
        deduplicated_text = "".join(
            character
            for offset, character in enumerate(text)
            if offset not in removed[index]
        )
        yield rows[index][0], len(removed[index]), len(repeated[index]), [
            (r[0], r[-1] + 1) for r in runs
        ], deduplicated_text


def test_passage_removal_matches_brute_force(spark, crowded):
    rows = remove_repeated_passages(create_documents_df(spark, ROWS)).collect()
    actual = [(*row[:3], [tuple(span) for span in row.spans], row.text) for row in rows]
    assert sort_rows(actual) == sort_rows(compute_expected_rows(ROWS))
    assert {row.doc_id for row in rows if row.spans} == {
        *range(101, 112),
        120,
        201,
        202,
        300,
        301,
        302,
        None,
        403,
    }


def wrap_lines(text, *words_per_line):
    words = text.split()
    return "".join(
        f"{' '.join(words[start:end])}\n"
        for start, end in pairwise([0, *accumulate(words_per_line)])
    )


def test_removes_near_duplicate_passages_spanning_short_lines(spark, crowded):
    # Synthetic texts, edited so that only the last copy shares a 50-word run with its source.
    verse = generate_text(20, 96)
    note = generate_text(21, 120)
    listing = generate_text(22, 60)
    prefix = wrap_lines(generate_text(23, 30), 30)
    suffix = wrap_lines(generate_text(24, 40), 40)
    unique_text = wrap_lines(generate_text(25, 200), *[2] * 100)
    rows = [
        (1, wrap_lines(verse, 25, 48, 2, 21)),
        (2, wrap_lines(replace_words(verse, 35, 60), 25, 48, 2, 21)),
        (3, wrap_lines(note, *[20] * 6)),
        *[(4, prefix + wrap_lines(replace_words(note, 30, 79), *[20] * 6) + suffix)]
        * 2,
        (5, PARAGRAPH),
        (None, wrap_lines(replace_words(PARAGRAPH, 45), *[10] * 9)),
        (6, wrap_lines(replace_words(verse, 10, 30, 50, 70, 90), 25, 48, 2, 21)),
        (
            7,
            wrap_lines(PASSAGE, 35, 35)
            + wrap_lines(replace_words(PASSAGE, 35), 35, 35),
        ),
        (8, wrap_lines(listing, *[2] * 30)),
        (9, wrap_lines(listing, *[2] * 30) + unique_text),
    ]
    actual = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    # A passage of the last copy still meets the similarity threshold with two unique lines; the other 98 must remain.
    deduplicated_texts = {
        2: "",
        4: prefix + suffix,
        None: "",
        9: unique_text.split("\n", 2)[2],
    }
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(
        (n, deduplicated_texts.get(n, text)) for n, text in rows
    )
    assert {row.doc_id for row in actual if not row.repeated_chars} == {6, 7}


def test_search_sends_texts_to_python_in_small_batches(spark):
    small_batches, large_batches = (spark.sparkContext.accumulator(0) for _ in range(2))

    def count_batches_by_size(batches):
        for batch in batches:
            (small_batches if batch.nbytes < 2 << 20 else large_batches).add(1)
            yield batch

    docs_df = spark.range(0, 500, 1, 1).selectExpr(
        "id AS doc_id", "concat(repeat('x', 10000), id) AS text"
    )
    remove_repeated_passages(docs_df.mapInArrow(count_batches_by_size, docs_df.schema))
    assert small_batches.value > 0 and large_batches.value == 0


def test_search_reads_each_text_at_most_four_times(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        (1, PARAGRAPH),
        (2, replace_words(PARAGRAPH, 80)),
        (3, wrap_lines(replace_words(PARAGRAPH, 45), *[10] * 9)),
    ]
    docs_df = create_documents_df(spark, rows).select("doc_id", "text")
    remove_repeated_passages(docs_df.mapInArrow(count_rows, docs_df.schema))
    assert 0 < rows_read.value <= 4 * len(rows)


def test_only_colliding_units_become_candidates_and_signatures_match_their_text(spark):
    # Synthetic texts; MinHash signatures for the listing's overlapping passages are computed in several slices.
    listing = wrap_lines(generate_text(30, 3_000), *[1] * 3_000)
    texts = [
        "",
        f"\n{generate_text(31, 70)}\r\n {PARAGRAPH}\n",
        None,
        listing,
        replace_words(PARAGRAPH, 45),
        f" \n\n{listing}",
    ]
    texts += [
        wrap_lines(generate_text(32, 200), *[1] * 200),
        f"{PASSAGE}\n{replace_words(PASSAGE, 35)}",
    ]
    units = find_candidate_units(
        sketch_texts(create_documents_df(spark, list(enumerate(texts))))
    ).collect()
    spans = [(0, 3_000), *((line, line + 50) for line in range(2_951))]
    expected = [(1, 2, 3), (4, 0, 1), (7, 0, 1), (7, 1, 2)]
    expected += [
        (doc_id, line + offset, end + offset)
        for doc_id, offset in [(3, 0), (5, 2)]
        for line, end in spans
    ]
    assert sorted((unit.row_key.id, unit.line, unit.end) for unit in units) == sorted(
        expected
    )

    lines = [(text or "").split("\n") for text in texts]
    unit_texts = [
        "\n".join(lines[unit.row_key.id][unit.line : unit.end]) for unit in units
    ]
    expected_signatures = (
        MinHasher(5, 18 * 6, 1, 50).sign(pa.array(unit_texts)).to_pylist()
    )
    assert [
        {"digest": unit.digest, "signature": unit.signature} for unit in units
    ] == expected_signatures
    assert [unit.bytes for unit in units] == [
        len(unit_text.encode()) for unit_text in unit_texts
    ]


def test_overlapping_windows_are_merged_into_one_run(spark):
    rows = [
        (n, f"{generate_text(40 + n, 50)} {PASSAGE} {generate_text(50 + n, 50)}")
        for n in range(4)
    ]
    runs = find_verbatim_runs(create_documents_df(spark, rows)).collect()
    actual = [
        (
            run.row_key.id,
            rows[run.row_key.id][1].encode()[run.start : run.end],
            run.removed,
        )
        for run in runs
    ]
    assert sorted(actual) == [(n, PASSAGE.encode(), n > 0) for n in range(4)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_tune_bands_selects_widest_bands_meeting_target_recall():
    assert tune_bands(0.8, 0.995) == (18, 6)
    assert tune_bands(1.0, 0.995) == (1, 128)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.01, 0.995)
