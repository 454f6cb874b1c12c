"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split, left to right, into the longest phrases found in a language's training sample.
The phrase count times the encoding cost per phrase estimates the text's cross-entropy, and the language
with the lowest value is predicted. A suffix automaton per sample finds the phrases in linear time.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import project
from quotewright.llm.automaton import Automaton
from quotewright.llm.groups import materialize
from quotewright.llm.texts import (
    sanitize_text,
    to_struct_array,
    make_text_udf,
    to_utf8_buffer,
)

UNDETERMINED = "und"

_SLICE_BYTES = 4 << 20

# Appended to each text. This byte is invalid in UTF-8, so no phrase can span it.
_SEPARATOR = 0xFF

# Lowercases ASCII letters and maps all other ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()

# Softmax temperature: a margin of this many bits (about one phrase) multiplies a language's odds by e.
_BITS_PER_NAT = 16


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier holding each language's phrase automaton and per-phrase cost in bits."""

    languages: list[str]
    automata: list[Automaton]
    phrase_bits: np.ndarray

    def predict(self, column: str) -> Column:
        """Predict the language of a text column as a struct of (lang_pred, score, bits_per_byte)."""
        return make_text_udf(
            self._judge,
            "lang_pred string, score double, bits_per_byte double",
            _SLICE_BYTES,
        )(column)

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase counts by language and text, and the byte length of each normalized text."""
        data = _normalize_texts(texts)
        ends = np.flatnonzero(data == _SEPARATOR)
        counts = np.empty((len(self.automata), len(texts)))
        for row, automaton in zip(counts, self.automata, strict=True):
            phrase_starts = np.flatnonzero(automaton.run(data) < automaton.width**2)
            row[:] = np.diff(np.searchsorted(phrase_starts, ends), prepend=-1) - 1
        return counts, np.diff(ends, prepend=-1) - 1

    def _judge(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            unknown = pa.repeat(UNDETERMINED, len(texts))
            return to_struct_array(
                lang_pred=unknown,
                score=np.zeros(len(texts)),
                bits_per_byte=pa.nulls(len(texts), "double"),
            )
        phrase_counts, lengths = self.phrases(texts)
        bits = phrase_counts * self.phrase_bits[:, None]
        min_bits = bits.min(axis=0)
        has_letters = pc.match_substring_regex(texts, r"\pL")
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letters,
                pa.array(self.languages).take(bits.argmin(axis=0)),
                UNDETERMINED,
            ),
            score=pc.if_else(
                has_letters,
                1 / np.exp((min_bits - bits) / _BITS_PER_NAT).sum(axis=0),
                0.0,
            ),
            bits_per_byte=pc.if_else(
                has_letters, min_bits / np.maximum(lengths, 1), None
            ),
        )


def fit_language_model(
    labelled_df: DataFrame, sample_rows: int = 1_000, excerpt_chars: int = 160
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of at most `sample_rows` rows, roughly balanced across languages.

    Each row contributes `excerpt_chars` characters from its middle, to avoid headings and footers. These
    two limits bound the model size. `doc_id` is only used for sampling. Rows with a null language or no
    letters are ignored; if no rows remain, the model has no languages.
    """
    training_df = project(
        labelled_df.filter("lang IS NOT NULL"),
        "doc_id",
        "lang",
        text=sanitize_text("text"),
    )
    counts_df = materialize(
        training_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(sample_rows)
    )
    sampled_df = project(
        training_df.join(F.broadcast(counts_df), "lang"),
        "lang",
        place="(xxhash64(doc_id, text) / pow(2, 64) + 0.5) * count",
        excerpt=f"substring(text, 1 + greatest(length(text) - {excerpt_chars}, 0) DIV 2, {excerpt_chars})",
    ).filter(rf"IF(place <= {sample_rows}, excerpt, '') RLIKE r'\p{{L}}'")
    excerpts = defaultdict(list)
    for row in sampled_df.orderBy("place", "lang", "excerpt").take(sample_rows):
        excerpts[row.lang].append(row.excerpt)
    return build_language_model(excerpts)


def build_language_model(samples: dict[str, list[str]]) -> LanguageModel:
    """Build a model from a mapping of language to sample texts."""
    languages = sorted(samples)
    normalized = [
        _normalize_texts(pa.array(list(dict.fromkeys(samples[language]))))
        for language in languages
    ]
    # A phrase is encoded as either an offset into the sample or a literal byte missing from the sample.
    phrase_bits = np.log2([len(sample) + 256 for sample in normalized])
    return LanguageModel(
        languages,
        [_build_phrase_automaton(sample) for sample in normalized],
        phrase_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `bits_per_byte` for each row, based only on its full text.

    The score is the predicted language's softmax probability, from 0 to 1. Ties go to the language that
    sorts first. Null texts and texts without letters get `und` with score 0, as do all texts if the model
    has no languages. Duplicate rows are preserved.
    """
    return docs.select("doc_id", model.predict("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least `min_score`, preserving all columns."""
    prediction = model.predict("text")
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _normalize_texts(texts: pa.Array) -> np.ndarray:
    """Return the normalized texts as one byte array, with a separator after each text.

    Lowercases ASCII letters, replaces ASCII digits and punctuation with spaces, and collapses repeated spaces.
    """
    data, offsets = to_utf8_buffer(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets[1:], _SEPARATOR)
        .tobytes()
        .translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    non_space = normalized != ord(" ")
    return normalized[non_space | np.roll(non_space, 1)]


def _build_phrase_automaton(sample: np.ndarray) -> Automaton:
    """Build a sample's suffix automaton, with fallback transitions so that a mismatched byte starts a new phrase.

    The first `width` rows, one per column, are the states for a phrase that just started with that byte.
    Column 0 is reserved for the separator and for bytes missing from the sample.
    """
    alphabet = np.setdiff1d(sample, [_SEPARATOR])
    width = len(alphabet) + 1
    byte_to_column = np.zeros(256, np.uint8)
    byte_to_column[alphabet] = np.arange(1, width)
    edges = _build_suffix_automaton(byte_to_column[sample].tolist())
    table = np.tile(np.arange(width, dtype=np.int32), (width + len(edges), 1))
    for row, transitions in zip(table[width:], edges, strict=True):
        for symbol, target in transitions.items():
            row[symbol] = width + target
    table[:, 0] = 0
    table[1:width] = table[table[width, 1:]]
    return Automaton.from_table(byte_to_column, table)


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return the transitions of the minimal suffix automaton, which matches every substring (Blumer et al., 1985)."""
    edges, suffix_links, lengths = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges
