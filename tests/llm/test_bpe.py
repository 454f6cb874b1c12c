import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quotewright.llm.bpe import (
    RankQueue,
    Vocabulary,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from quotewright.llm.pretokens import PATTERN, expand_pattern, split_texts
from quotewright.llm.queries import token_digests
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    collect_sorted_tuples,
)

EDGE_CASE_TEXTS = st.lists(
    st.text("''''  \n\t\x1c\x85\xa0　strevmldS19½é語🙂.\0", max_size=24), max_size=6
)


@settings(max_examples=400, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_pretokenization_matches_regex_pattern(vocabulary, texts):
    pretokens, offsets = split_texts(pa.array(texts, pa.string()), vocabulary.classes)
    actual = [
        [pretoken.decode() for pretoken in pretokens[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]
    assert actual == list(
        map(re.compile(expand_pattern(vocabulary.classes)).findall, texts)
    )


def test_character_classes_match_tiktoken(vocabulary, expected_ids):
    texts = [
        f"{chr(code_point)}'s"
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    EDGE_CASE_TEXTS
    | st.lists(st.text(st.characters(exclude_categories=["Cs"])), max_size=6)
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_very_long_pretokens(vocabulary, expected_ids):
    rng = random.Random(1)
    texts = [
        "a" * 20_001,
        "=" * 9_999,
        "ab" * 9_000,
        " " * 9_000,
        "".join(rng.choices("etaoinsh", k=30_000)),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]
    large_input = pa.array(["".join(rng.choices("etaoinsh", k=1_000_000))])
    assert vocabulary.decode(vocabulary.encode(large_input)) == large_input.cast(
        pa.binary()
    )


@pytest.mark.parametrize("seed", range(25))
def test_matches_tiktoken_when_merge_enables_lower_rank_merge(seed):
    rng = random.Random(seed)
    multibyte_tokens = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30))
    )
    tokens = [bytes([byte]) for byte in range(256)] + multibyte_tokens
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "shuffled", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(60)]
    assert Vocabulary(tokens).encode(pa.array(texts)).to_pylist() == [
        encoding.encode_ordinary(t) for t in texts
    ]


def test_rank_queue_pops_in_order_across_three_levels():
    queue = RankQueue(50_000)
    ranks = [49_999, 0, 4_096, 63, 64, 4_095, 63]
    for position, rank in enumerate(ranks):
        queue.push(rank, np.array([position]))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, positions.tolist()))
    assert popped == [
        (0, [1]),
        (63, [3, 6]),
        (64, [4]),
        (4_095, [5]),
        (4_096, [2]),
        (49_999, [0]),
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="each byte"):
        Vocabulary([b"a", b"b", b"ab"])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids, rows):
    docs_df = create_documents_df(spark, rows)
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text, *_ in rows
    ]
    assert collect_sorted_tuples(
        encode_and_decode(docs_df, vocabulary), "doc_id", "ids", "decoded"
    ) == sort_rows(expected)
    decoded_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == sort_rows(
        row[::2] for row in expected
    )


def test_handles_invalid_utf8_and_unknown_token_ids(spark, vocabulary, expected_ids):
    # The 0xFF byte and the null and out-of-range token IDs are deliberately invalid.
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert encode_texts(invalid_utf8_df, vocabulary).first().ids == expected_ids(
        "a\N{REPLACEMENT CHARACTER}b"
    )
    ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 99_999, 65])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_tuples(
        decode_ids(ids_df, vocabulary), "doc_id", "decoded"
    ) == [(1, b""), (2, b"ab")]


def test_token_digests_match_tiktoken_on_sample_data(spark, sample_dir, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text or "")
        )

    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    actual = collect_sorted_tuples(
        token_digests(spark, sample_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == sort_rows(
        (row["doc_id"], *compute_digests(row["text"])) for row in rows
    )
