"""Per-symbol range joins whose cost scales with the output size.

A plain equi-join on symbol with a range condition compares every fact of a symbol with every one
of its entries. That is fastest in the usual case of a few entries, but is quadratic for a hot
symbol with many entries. A hot symbol's entries are therefore sorted into fixed-size pages
under a shallow tree of page ranges, which is traversed with one join per level.
"""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame

from quotewright import settings
from quotewright.functions.columns import aggregate, extend, project
from quotewright.operators import measures
from quotewright.operators.joins import LookupTable, AsOfInput
from quotewright.operators.measures import Measure
from quotewright.operators.series import Series
from quotewright.operators.skew import row_bytes
from quotewright.sources.scratch import materialise

_PAGE_KEY = ("symbol", "_page")
_INTERVAL_COLUMNS = ("_at", "_until", "_mark")

# Maximum comparisons allowed for a hot symbol in a plain join: seconds of work for one task.
_MAX_COMPARISONS_PER_SYMBOL = 200_000_000


class RangeIndex:
    """An index of entries by `symbol` and range from `low` to `high`. A symbol's ranges may share only endpoints.

    `tie` is the tiebreaker for entries with the same `low`. A null `high` means no upper bound.
    """

    def __init__(self, entries: DataFrame, low: str, high: str, tie: str):
        self.entries = entries
        self._low, self._high, self._tie = low, high, tie
        self._page = max(2, settings.HOT_SYMBOL_RULES.of(entries.sparkSession))
        self._sizes = aggregate(
            entries,
            ["symbol"],
            _entries="count(*)",
            _bytes=f"sum({row_bytes(entries)})",
        )
        size_stats = self._sizes.selectExpr(
            "coalesce(max(_entries), 0)", "coalesce(sum(_bytes), 0)"
        )
        [(self.most_entries, self._bytes)] = size_stats.collect()

    def only(self, condition: str) -> RangeIndex:
        """Return an index filtered by `condition`, recomputing size statistics only if the plan could change."""
        if self.most_entries > self._page or not self._everything().is_broadcast:
            return RangeIndex(
                self.entries.filter(condition), self._low, self._high, self._tie
            )
        subset = copy.copy(self)
        subset.entries = self.entries.filter(condition)
        return subset

    def join(
        self,
        facts: DataFrame,
        up_to: str,
        above: str | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Join each fact to its symbol's entries that start at or before `up_to` and end after `above`."""

        def overlaps(low: str, high: str) -> str:
            return f"{low} <= {up_to}" + (
                f" AND ({high} IS NULL OR {high} > {above})" if above else ""
            )

        condition = f"{overlaps(self._low, self._high)} AND ({where})"
        plain_lookup, hot_symbols = self.divide(facts)
        if not hot_symbols:
            return plain_lookup.join(facts, where=condition)
        *internal_levels, leaves = self._tree
        paged_facts = extend(facts, _page="0L")
        for level in internal_levels:
            # Facts that overlap no child page, including those of non-hot symbols, default to the first child.
            paged_facts = level.join(paged_facts, "left", overlaps("_from", "_to"))
            paged_facts = extend(
                paged_facts, _page=f"coalesce(_child, _page * {self._page})"
            ).drop("_child", "_from", "_to")
        return leaves.join(paged_facts, where=condition).drop("_page")

    def divide(self, facts: DataFrame) -> tuple[LookupTable, LookupTable | None]:
        """Return the entries suitable for a plain join with `facts`, and the excluded hot symbols, if any."""
        full_lookup = self._everything()
        if self.most_entries <= self._page or (
            full_lookup.is_broadcast and self._few_comparisons(facts)
        ):
            return full_lookup, None
        return (
            LookupTable(self._uncrowded_entries(), ["symbol"], self._bytes),
            self._crowded,
        )

    def _few_comparisons(self, facts: DataFrame) -> bool:
        """Check whether a plain join needs few comparisons per fact and symbol, as when hot symbols are rarely quoted."""
        symbol_counts = aggregate(facts, ["symbol"], _facts="count(*)").join(
            self._sizes, "symbol", "left"
        )
        cost_condition = f"sum(_pairs) / sum(_facts) <= {self._page / 4} AND max(_pairs) <= {_MAX_COMPARISONS_PER_SYMBOL}"
        [(is_within_limits,)] = (
            extend(symbol_counts, _pairs="double(_facts) * _entries")
            .selectExpr(f"coalesce({cost_condition}, true)")
            .collect()
        )
        return is_within_limits

    def _everything(self) -> LookupTable:
        return LookupTable(self.entries, ["symbol"], self._bytes)

    def _uncrowded_entries(self) -> DataFrame:
        return self._crowded.join(self.entries, "left_anti")

    @cached_property
    def _crowded(self) -> LookupTable:
        return LookupTable(
            self._sizes.filter(f"_entries > {self._page}").drop("_bytes"), ["symbol"]
        )

    @cached_property
    def _tree(self) -> list[LookupTable]:
        """The tree levels from root to leaves. Only the first and last page a fact overlaps can be partial matches."""
        ordered = Series.split(
            self._crowded.join(self.entries, "left_semi"),
            ["symbol"],
            [self._low, self._tie],
        )
        ranked = ordered.running(_page=measures.count()).rows()
        paged = materialise(extend(ranked, _page=f"(_page - 1) DIV {self._page}"))
        leaves = paged.unionByName(extend(self._uncrowded_entries(), _page="0L"))
        levels = [LookupTable(leaves, _PAGE_KEY, self._bytes)]
        children = project(paged, *_PAGE_KEY, _from=self._low, _to=self._high)
        level_width = self.most_entries
        while level_width > self._page:
            level_width = -(-level_width // self._page)
            ranges = aggregate(
                children,
                ["symbol", "_page AS _child"],
                _from="min(_from)",
                _to="IF(any(_to IS NULL), NULL, max(_to))",
            )
            levels.append(
                LookupTable(extend(ranges, _page=f"_child DIV {self._page}"), _PAGE_KEY)
            )
            children = levels[-1].table.drop("_child")
        return levels[::-1]


class AsOfLookup:
    """An as-of lookup for when facts far outnumber lookup rows: only the lookup side is sorted.

    Each lookup row becomes an interval that ends at its symbol's next row and holds the running
    measures up to its start. Each fact then matches at most one interval.
    """

    def __init__(self, lookup: AsOfInput, **wanted: Measure):
        lookup_df, aliased_measures = lookup.values(["symbol"], wanted)
        series = (
            Series.split(lookup_df, ["symbol"], ["_at", "_mark"])
            .running(**aliased_measures)
            .ahead(_until="_at")
        )
        intervals = project(
            series.rows().filter("NOT _until <=> _at"),
            "symbol",
            *_INTERVAL_COLUMNS,
            *wanted,
        )
        self._index = RangeIndex(materialise(intervals), *_INTERVAL_COLUMNS)

    def join(self, facts: DataFrame, at: str) -> DataFrame:
        """Add to each fact the measures over its symbol's lookup rows at or before `at`, dropping unmatched facts."""
        return self._index.join(facts, up_to=at, above=at).drop(*_INTERVAL_COLUMNS)
