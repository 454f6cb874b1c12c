"""Joins that handle skewed keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright import settings
from quotewright.functions.columns import extend, join_on, project
from quotewright.operators.measures import Measure
from quotewright.operators.series import Series
from quotewright.operators.skew import profile_keys, row_bytes
from quotewright.sources.scratch import materialise


class LookupTable:
    """A table with a bounded number of rows per key, to be joined to facts that may be skewed.

    Tables like "one row per symbol" grow with the data, so the size is measured before the table
    is broadcast. Above the broadcast threshold both sides are shuffled, and each hot key is
    salted in proportion to its fact row count.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], size_bytes: int | None = None
    ):
        """Materialise the table and measure its size, unless `size_bytes` is given."""
        if size_bytes is None:
            table = materialise(table)
            [(size_bytes,)] = table.selectExpr(
                f"coalesce(sum({row_bytes(table)}), 0)"
            ).collect()
        self.table = table
        self.on = list(on)
        self.size_bytes = size_bytes

    @property
    def is_broadcast(self) -> bool:
        return self.size_bytes <= settings.BROADCAST_BYTES.of(self.table.sparkSession)

    def join(
        self, facts: DataFrame, how: str = "inner", where: str = "true"
    ) -> DataFrame:
        """Join on equal keys and the `where` condition. `how` is inner, left, left_semi or left_anti."""
        table, join_keys = self.table, self.on
        if self.is_broadcast:
            table = F.broadcast(table)
        elif (profile := profile_keys(facts, join_keys)).skewed:
            salt_counts = project(
                profile.hot_keys(),
                *join_keys,
                _salts=f"int(ceil(2 * _rows / {profile.fair_share}))",
            )
            hot_keys = F.broadcast(materialise(salt_counts))
            facts, table = (
                join_on(side, hot_keys, join_keys, "left") for side in (facts, table)
            )
            facts = extend(
                facts, _salt="pmod(spark_partition_id(), coalesce(_salts, 1))"
            )
            table = extend(table, _salt="explode(sequence(0, coalesce(_salts, 1) - 1))")
            join_keys = [*join_keys, "_salt"]
        return join_on(facts, table, join_keys, how, where).drop("_salt", "_salts")


@dataclass(frozen=True)
class AsOfInput:
    """One side of an as-of join: `at` is the sort key, such as time or price, and `tie` a non-null tiebreaker."""

    frame: DataFrame
    at: str
    tie: str

    def values(
        self, by: Sequence[str], wanted: Mapping[str, Measure]
    ) -> tuple[DataFrame, dict[str, Measure]]:
        """Select the keys, `_at`, `_mark` and the measure inputs, and rewrite the measures to use those columns."""
        value_exprs = {
            f"_mark_{name}": measure.value for name, measure in wanted.items()
        }
        aliased_measures = {
            name: replace(measure, value=f"_mark_{name}")
            for name, measure in wanted.items()
        }
        return (
            project(self.frame, *by, _at=self.at, _mark=self.tie, **value_exprs),
            aliased_measures,
        )


def as_of_join(
    left: AsOfInput, right: AsOfInput, by: Sequence[str], **wanted: Measure
) -> DataFrame:
    """Add to each left row the measures over right rows with the same key at or before it, or nulls if none match.

    Both sides are unioned into one ordered series, which avoids a pairwise join: `last` gives the usual
    as-of join, and the other measures are equivalent to an inequality join followed by an aggregation.
    """
    right_df, aliased_measures = right.values(by, wanted)
    left_df = extend(left.frame, _at=left.at, _probe=left.tie)
    # Right rows have a null `_probe`, so they sort before left rows with the same `_at`.
    order_by = ["_at", "_probe", "_mark"]
    merged = Series.split(
        left_df.unionByName(right_df, allowMissingColumns=True), by, order_by
    )
    joined = merged.running(**aliased_measures).rows().filter("_probe IS NOT NULL")
    return joined.drop(
        *order_by, *(measure.value for measure in aliased_measures.values())
    )
