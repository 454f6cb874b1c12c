"""Detect credentials with a combined DFA for all rules.

A single reverse pass over the bytes marks every offset where a match of any rule starts. A second,
anchored DFA runs forward from only those offsets to find each match's span. The cost per byte is
therefore independent of the number of rules.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotewright.llm.patterns import compile_patterns
from quotewright.llm.texts import (
    to_code_point_offsets,
    to_list_array,
    to_struct_array,
    make_text_udf,
    to_utf8_buffer,
)

_SLICE_BYTES = 4 << 20


class Rule(NamedTuple):
    """A `secret` pattern with an optional prefix pattern, `lead`. Matches are leftmost-longest and non-overlapping.

    A match whose secret is shorter than `min_bytes` is not reported, but still consumes its input.
    The reported span covers only the secret, unless `whole_match` is set to include the prefix.
    """

    kind: str
    secret: str
    lead: str = ""
    min_bytes: int = 1
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_bytes=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a publicly documented prefix or format.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("bearer", r"[A-Za-z0-9._~+/=-]+", r"Bearer +", 20),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", min_bytes=40),
    Rule("google", r"AIza[A-Za-z0-9_-]+", min_bytes=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return each row's `doc_id`, `text` and `secrets`, an array of (kind, start, end).

    Spans are end-exclusive code point ranges covering the secret or the whole match, depending on the rule.
    They are sorted by start, then by rule, and spans from different rules may overlap. Null or empty text
    yields an empty array. Texts are never truncated, and duplicate rows are reported separately.
    """
    scan_udf = make_text_udf(
        Scanner(rules).scan,
        "array<struct<kind: string, start: bigint, end: bigint>>",
        _SLICE_BYTES,
    )
    return docs.select("doc_id", "text", scan_udf("text").alias("secrets"))


class Scanner:
    """A secret scanner that finds match starts with a reverse DFA and match ends with a forward DFA."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        full_patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        self.finder, self.beginning = compile_patterns(full_patterns, backwards=True)
        self.reader, self.ending = compile_patterns(
            [*full_patterns, *(rule.lead for rule in rules)]
        )
        transitions = (
            self.reader.moves.reshape(-1, self.reader.width) // self.reader.width
        )
        self.hopeless = (transitions == np.arange(len(transitions))[:, None]).all(
            axis=1
        ) & (self.ending == 0)

    def scan(self, texts: pa.Array) -> pa.Array:
        data, bounds = to_utf8_buffer(texts)
        states = self.finder.run(data[::-1].copy())
        hits = np.flatnonzero(
            np.repeat(self.beginning != 0, self.finder.width).take(states)
        )[::-1]
        starts = len(data) - 1 - hits
        masks = self.beginning[states[hits] // self.finder.width]
        matches = sorted(
            (start, rule_id, end)
            for rule_id in range(len(self.rules))
            for start, end in self._secrets(
                rule_id, memoryview(data), bounds, starts[masks >> rule_id & 1 == 1]
            )
        )
        start, rule_id, end = np.array(matches, np.int64).reshape(-1, 3).T
        char_start, char_end, text_start = to_code_point_offsets(
            data, start, end, bounds[np.searchsorted(bounds, start, "right") - 1]
        )
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_id)
        return to_list_array(
            to_struct_array(
                kind=kinds, start=char_start - text_start, end=char_end - text_start
            ),
            np.searchsorted(start, bounds),
        )

    def _secrets(
        self, rule_id: int, data: memoryview, bounds: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield one rule's secret spans, discarding candidates that only match across a text boundary."""
        text_ends = bounds[np.searchsorted(bounds, starts, "right")]
        index = 0
        while index < len(starts):
            start = int(starts[index])
            secret_start, end = self._extent(
                rule_id, data, start, int(text_ends[index])
            )
            if end - secret_start >= self.rules[rule_id].min_bytes:
                yield (start if self.rules[rule_id].whole_match else secret_start), end
            index = max(index + 1, np.searchsorted(starts, end))

    def _extent(
        self, rule_id: int, data: memoryview, start: int, text_end: int
    ) -> tuple[int, int]:
        """Return the secret's start and end byte offsets for the longest match at `start`."""
        transitions, byte_classes, accept_masks, is_dead_state = map(
            memoryview,
            (self.reader.moves, self.reader.columns, self.ending, self.hopeless),
        )
        state, prefix_end, span = 0, start, (start, start)
        for position in range(start, text_end):
            state = transitions[state + byte_classes[data[position]]]
            row = state // self.reader.width
            if is_dead_state[row]:
                break
            if accept_masks[row] >> rule_id & 1:
                span = prefix_end, position + 1
            if accept_masks[row] >> (len(self.rules) + rule_id) & 1:
                prefix_end = position + 1
        return span
