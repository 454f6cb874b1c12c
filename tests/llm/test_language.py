import random

import pyarrow as pa
import pytest

from quotewright.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    build_language_model,
)
from quotewright.llm.queries import document_languages, read_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, collect_sorted_tuples

SAMPLES = {
    "en": [
        "the weather is fine and the children play in the garden",
        "a row that comes without an answer",
    ],
    "ru": ["погода хорошая и дети играют в саду"],
    "zh": ["天气很好孩子们在花园里玩"],
}


def parse_greedy_phrases(text, samples):
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and any(
            text[start : end + 1] in sample for sample in samples
        ):
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


def test_phrase_counts_match_greedy_longest_match_search():
    rng = random.Random(5)
    samples = {
        name: ["".join(rng.choices(name, k=300)) for _ in range(3)]
        for name in ("ab", "abc", "bcd")
    }
    samples["periodic"] = ["a" * 97]
    texts = [
        "".join(rng.choices("aabbcdx", k=rng.choice([0, 1, 9, 2_500])))
        for _ in range(24)
    ] + ["a" * 5_000]
    model = build_language_model(samples)
    counts, _ = model.phrases(pa.array(texts))
    assert counts.tolist() == [
        [parse_greedy_phrases(text, samples[name]) for text in texts]
        for name in model.languages
    ]


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir), "doc_id"
    )
    [(accuracy, min_score, max_score)] = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))", "min(score)", "max(score)")
        .collect()
    )
    assert accuracy >= 0.97 and 0 <= min_score <= max_score <= 1


def test_classifies_full_text_across_scripts_and_edge_cases(spark):
    rows = [*EDGE_CASE_ROWS, (1, "ДЕТИ играют"), (2, "孩子们玩")]
    rows += [(3, "the garden " * 300 + "дети играют в саду " * 3_000)]
    docs_df = create_documents_df(spark, rows)
    model = build_language_model(SAMPLES)
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id: row.lang_pred for row in predictions if row.doc_id} == {
        **dict.fromkeys([9001, 9002, 9003, 9004], "und"),
        **{9005: "en", 9006: "en", 1: "ru", 2: "zh", 3: "ru"},
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else row.score > 0.9
        for row in predictions
    )
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert collect_sorted_tuples(identified_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (9005,),
        (9006,),
        (9006,),
        (None,),
    ]


def test_breaks_language_ties_alphabetically(spark):
    [row] = identify_languages(
        create_documents_df(spark, [(1, "same")]),
        build_language_model({"b": ["same"], "a": ["same"]}),
    ).collect()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_learns_minority_language_regardless_of_partitioning(spark):
    rows = [
        *((n, f"{SAMPLES['en'][0]} {chr(97 + n % 26)}", "en") for n in range(2_000)),
        (-1, SAMPLES["ru"][0], "ru"),
    ]
    first_model, second_model = (
        fit_language_model(
            create_documents_df(spark, rows + EDGE_CASE_ROWS).repartition(n),
            sample_rows=20,
        )
        for n in (1, 5)
    )
    assert first_model.languages == ["en", "ru"]
    assert (first_model.automata[0].moves == second_model.automata[0].moves).all()


@pytest.mark.parametrize(
    "rows", [[(1, "no label", None), (2, "42", "en")], []], ids=["unlabelled", "empty"]
)
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    docs_df = create_documents_df(spark, rows)
    assert collect_sorted_tuples(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred", "score"
    ) == [("und", 0.0)] * len(rows)
