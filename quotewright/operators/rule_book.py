"""Match quotes against threshold rules.

A quote matches a rule if their non-null symbols are equal and its close is at or above the
threshold, with both values finite. Symbols with few rules use a direct join. For hot symbols with
many rules, matches are found through a range index, and aggregated without enumerating the pairs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, project
from quotewright.operators import measures
from quotewright.operators.joins import AsOfInput, as_of_join
from quotewright.operators.measures import Measure
from quotewright.operators.prices import IS_PRICED_QUOTE, IS_PRICED_RULE
from quotewright.operators.range_index import AsOfLookup, RangeIndex
from quotewright.operators.series import Series
from quotewright.sources.scratch import materialise

RULE_KEY = ["rule_id", "symbol"]

_DIGIT_BITS = 4
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1


@dataclass(frozen=True)
class SinceRuleMeasures:
    """Measures restricted to quotes whose `quote_at` is at or after the rule's `rule_at`."""

    quote_at: str
    rule_at: str
    measures: Mapping[str, Measure]


@dataclass(frozen=True)
class RuleMatcher:
    """Matches quotes against an index of the rules that have a symbol and a finite threshold.

    Rules need `rule_id`, `symbol` and `threshold`; quotes need `quote_id`, `symbol` and
    `close_price`. Other columns pass through, and must not have the same name on both sides.
    """

    index: RangeIndex

    @classmethod
    def of(cls, rules: DataFrame) -> RuleMatcher:
        return cls(
            RangeIndex(
                rules.filter(IS_PRICED_RULE), "threshold", "threshold", "rule_id"
            )
        )

    @property
    def rules(self) -> DataFrame:
        return self.index.entries

    def only(self, condition: str) -> RuleMatcher:
        """Return a matcher filtered to the rules that satisfy `condition`."""
        return RuleMatcher(self.index.only(condition))

    def matches(
        self, quotes: DataFrame, lower_bound: str | None = None, where: str = "true"
    ) -> DataFrame:
        """Return one row per matching quote-rule pair.

        If `lower_bound` is given, only thresholds above that quote column match.
        """
        return self.index.join(
            quotes.filter(IS_PRICED_QUOTE), "close_price", lower_bound, where
        )

    def summarise(
        self, quotes: DataFrame, since: SinceRuleMeasures | None = None, **ever: Measure
    ) -> DataFrame:
        """Aggregate matching quotes per RULE_KEY. Unmatched rules are omitted or have all-null measures."""
        quotes = quotes.filter(IS_PRICED_QUOTE)
        non_hot_rules, hot_symbols = self.index.divide(quotes)
        is_active = f"{since.quote_at} >= {since.rule_at}" if since else "true"
        since_measures = (
            {name: measure.only(is_active) for name, measure in since.measures.items()}
            if since
            else {}
        )
        pairs = non_hot_rules.join(
            quotes,
            where=f"close_price >= threshold AND {'true' if ever else is_active}",
        )
        non_hot_summary = aggregate(
            pairs, RULE_KEY, **measures.to_aggregate_exprs(ever | since_measures)
        )
        if not hot_symbols:
            return non_hot_summary
        quotes = hot_symbols.join(quotes, "left_semi")
        rules = hot_symbols.join(self.rules)
        hot_summaries = (
            [_aggregate_matches(quotes, rules, ["symbol"], ever)] if ever else []
        )
        if since:
            hot_summaries.append(
                _aggregate_matches_since(quotes, rules, since, self.index.most_entries)
            )
        return non_hot_summary.unionByName(
            reduce(
                lambda left, right: left.join(right, RULE_KEY, "left"), hot_summaries
            )
        )


def build_threshold_lookup(rules: DataFrame, **rule_measures: Measure) -> AsOfLookup:
    """Build a lookup from a symbol and a finite close price to measures over all matching rules."""
    return AsOfLookup(
        AsOfInput(rules.filter(IS_PRICED_RULE), "threshold", "rule_id"), **rule_measures
    )


def _aggregate_matches(
    quotes: DataFrame, rules: DataFrame, by: list[str], aggs: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate the quotes at or above each rule row's threshold, using a running total in descending price order."""
    price_levels = aggregate(
        quotes, [*by, "close_price"], **measures.to_aggregate_exprs(aggs)
    )
    totals = as_of_join(
        AsOfInput(
            materialise(project(rules, *by, "rule_id", "threshold")),
            "-threshold",
            "rule_id",
        ),
        AsOfInput(materialise(price_levels), "-close_price", "0"),
        by,
        **measures.merge_measures(aggs),
    )
    return project(totals, *RULE_KEY, *aggs)


def _aggregate_matches_since(
    quotes: DataFrame, rules: DataFrame, since: SinceRuleMeasures, max_rules: int
) -> DataFrame:
    """Aggregate like `_aggregate_matches`, with an additional inequality condition on time.

    Each row is assigned an epoch, the number of earlier rules for its symbol, so a quote follows a
    rule if and only if its epoch is greater. In that case the two epochs share a hexadecimal prefix
    and the quote's next digit is greater. Grouping by digit position and prefix leaves only the
    price to compare within a group, and each such quote-rule pair falls in exactly one group.
    """
    timeline = extend(quotes, _at=since.quote_at, _is_rule="0L").unionByName(
        project(
            rules,
            "symbol",
            "rule_id",
            "threshold",
            "_entries",
            _at=since.rule_at,
            _is_rule="1L",
        ),
        allowMissingColumns=True,
    )
    # Rules have a null quote_id, so they sort before quotes with the same timestamp.
    ordered = Series.split(
        timeline.filter("_at IS NOT NULL"), ["symbol"], ["_at", "quote_id", "rule_id"]
    )
    with_epoch = materialise(
        ordered.running(_epoch=measures.total("_is_rule"))
        .extend(_epoch="_epoch - _is_rule")
        .rows()
    )

    digits = extend(
        with_epoch,
        _shift=f"explode(sequence(0, {max_rules.bit_length() - 1}, {_DIGIT_BITS}))",
    )
    prefixes = extend(digits, _prefix="shiftright(_epoch, _shift)")
    quote_groups = prefixes.filter(f"_is_rule = 0 AND _prefix & {_DIGIT_MASK} > 0")
    max_prefix = f"least(_prefix | {_DIGIT_MASK}, shiftright(_entries, _shift))"
    rule_groups = extend(
        prefixes.filter(f"_is_rule = 1 AND _prefix < {max_prefix}"),
        _prefix=f"explode(sequence(_prefix + 1, {max_prefix}))",
    )
    partial_aggs = _aggregate_matches(
        quote_groups, rule_groups, ["symbol", "_shift", "_prefix"], since.measures
    )
    return aggregate(
        partial_aggs,
        RULE_KEY,
        **measures.to_aggregate_exprs(measures.merge_measures(since.measures)),
    )
