"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotewright.llm.automaton import Automaton
from quotewright.llm.patterns import compile_patterns
from quotewright.llm.queries import secret_report
from quotewright.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    Scanner,
    find_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    collect_sorted_tuples,
)

# Fragments used to generate random texts with many near misses.
FRAGMENTS = [
    *"token TOKEN Secret passw d ord api _ key = : \" ' . - é 語 \n AKIA ghp_ AIza xoxb- eyJ .eyJ Bearer".split(
        " "
    ),
    *(
        " ",
        " ",
        "abcde",
        "0123456789ab",
        "0123456789",
        "ABCDEFGH",
        "-----BEGIN RSA PRIVATE KEY-----",
    ),
]


def find_spans_with_regex(text, rules, whole=()):
    spans = [
        (
            match.start(0 if rule in whole else "secret"),
            rule_index,
            match.end("secret"),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"(?:{rule.lead})(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"]) >= rule.min_bytes
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def find_spans_with_scanner(texts, rules=DEFAULT_RULES):
    return [
        [tuple(span.values()) for span in spans]
        for spans in Scanner(rules).scan(pa.array(texts)).to_pylist()
    ]


def test_scanner_matches_regex_engine_on_random_texts():
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(6_000)
    ]
    texts += ["x eyJa.eyJb.c y", "f" * 23, "f" * 24, "token", "=abcdefgh"]
    expected = [find_spans_with_regex(text, DEFAULT_RULES) for text in texts]
    assert find_spans_with_scanner(texts) == expected
    assert {kind for spans in expected for kind, *_ in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }


def test_scanner_finds_known_spans():
    texts = [
        'é token = "' + "ab" * 12 + '"',
        "token=token: abcdefgh",
        "AKIA" + "X" * 15 + " AKIA" + "X" * 16,
    ]
    assert find_spans_with_scanner(texts) == [
        [("assign", 11, 35), ("hex", 11, 35)],
        [],
        [("access", 20, 40)],
    ]


def test_scanner_supports_custom_rules():
    rules = [Rule("pin", r"[0-9]{2,4}(?:-[^ 0-9]+)*", r"(?i:pin).?")]
    texts = ["PIN:12345 pin 7 Pin 42-ab-c9", "pin\n99"]
    assert find_spans_with_scanner(texts, rules) == [
        find_spans_with_regex(text, rules) for text in texts
    ]


def test_automaton_is_minimal():
    # The textbook minimal DFA has four states, plus one for bytes outside its alphabet.
    _, accepted = compile_patterns(["(?:a|b)*abb"])
    assert len(accepted) == 5
    assert len(compile_patterns(["a+|aa*|(?:aa)*a"])[1]) == len(
        compile_patterns(["a+"])[1]
    )


@pytest.mark.parametrize("pattern", [r"^key", r"(a)\1", r"a(?=b)", r"a+?", r"\bkey"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="not supported"):
        compile_patterns([pattern])


def test_parallel_lanes_are_exact_for_non_synchronizing_automaton():
    counter = Automaton.from_table(
        np.arange(256) % 2, np.array([[0, 1], [1, 2], [2, 0]])
    )
    data = np.random.default_rng(0).integers(0, 256, 10_500, np.uint8)
    assert (counter.run(data) // counter.width == np.cumsum(data % 2) % 3).all()


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (1, "語" * 700_000 + "f" * 300_000 + " secret:'hunter22'")], []],
)
def test_handles_edge_case_rows(spark, rows):
    actual = [
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in find_secrets(create_documents_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_spans_with_regex(text, DEFAULT_RULES))
        for doc_id, text, *_ in rows
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        'é API_Key = "' + "ab" * 12 + '"',
        "password=short",
        "Bearer " + "x" * 20 + " token:hunter22",
    ]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), tmp_path / "documents.parquet"
    )
    digests = [
        hashlib.sha256(base_spans).hexdigest()
        for base_spans in (b"assign:2:37,hex:13:37", b"", b"assign:28:42")
    ]
    assert collect_sorted_tuples(secret_report(spark, str(tmp_path)), "*") == [
        (1, 1, 0, 1, digests[0], "assign:2:37,hex:13:37"),
        (2, 0, 0, 0, digests[1], ""),
        (3, 1, 0, 0, digests[2], "bearer:7:27,assign:28:42"),
    ]


def test_report_matches_regex_engine_on_sample_data(spark, sample_dir):
    def compute_expected_report(text):
        base_spans, all_spans = (
            find_spans_with_regex(text, rules, whole=BASE_RULES)
            for rules in (BASE_RULES, DEFAULT_RULES)
        )
        base_spans_text, all_spans_text = (
            ",".join(":".join(map(str, span)) for span in spans)
            for spans in (base_spans, all_spans)
        )
        counts = (
            sum(kind == rule.kind for kind, *_ in base_spans) for rule in BASE_RULES
        )
        return (
            *counts,
            hashlib.sha256(base_spans_text.encode()).hexdigest(),
            all_spans_text,
        )

    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert collect_sorted_tuples(secret_report(spark, sample_dir), "*") == sort_rows(
        (r["doc_id"], *compute_expected_report(r["text"])) for r in rows
    )
