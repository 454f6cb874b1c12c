"""Incremental refresh of a stored daily indicator table."""

from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, project
from quotewright.functions.numbers import is_finite
from quotewright.operators import measures
from quotewright.operators.indicators import Indicator, add_indicators
from quotewright.operators.series import Series
from quotewright.operators.windows import Ordering

DAY_KEY = ("symbol", "price_date")
_PRICE_COLUMNS = (*DAY_KEY, "price_id", "price")

_NEEDS_RECOMPUTE = Indicator(
    "_changed_so_far", running={"_changed_so_far": measures.greatest("changed")}
)


def compute_upserts(
    stored: DataFrame, updates: DataFrame, indicators: dict[str, Indicator]
) -> DataFrame:
    """Return the rows to upsert into `stored` for a new batch of daily prices.

    The row with the highest `price_id` is kept for each symbol and day. A new or corrected day changes
    its own row and all later ones; earlier rows and unaffected symbols are not returned. The operation
    is idempotent: an already applied batch returns no rows.
    """
    valid_updates = updates.filter(is_finite("price"))
    affected = stored.join(
        valid_updates.select("symbol").distinct(), "symbol", "left_semi"
    )
    # Only the updates can contain duplicate days, so only they need deduplicating before the shuffle by symbol.
    latest_updates = aggregate(
        valid_updates,
        DAY_KEY,
        price_id="max(price_id)",
        price="max_by(price, price_id)",
    )
    daily_prices = _deduplicate_daily_prices(
        project(affected, *_PRICE_COLUMNS, is_new="false").unionByName(
            extend(latest_updates, is_new="true")
        )
    )
    series = Series.bounded(daily_prices, ["symbol"], ["price_date"])
    return (
        add_indicators(series, "price", stale=_NEEDS_RECOMPUTE, **indicators)
        .rows()
        .filter("stale")
        .drop("changed", "stale")
    )


def _deduplicate_daily_prices(prices: DataFrame) -> DataFrame:
    """Keep the row with the highest `price_id` per symbol and day, flagging new or corrected days as `changed`.

    The window shares its shuffle and sort with the downstream indicators.
    """
    over_clause = Ordering(("symbol",), ("price_date", "price_id", "is_new")).over()
    is_duplicate = f"lag(price_date) {over_clause} <=> price_date AND lag(price_id) {over_clause} <=> price_id"
    flagged = extend(
        prices,
        superseded=f"lead(is_new) {over_clause} IS NOT NULL AND lead(price_date) {over_clause} <=> price_date",
        changed=f"is_new AND price_id IS NOT NULL AND NOT ({is_duplicate})",
    )
    return project(flagged.filter("NOT superseded"), *_PRICE_COLUMNS, "changed")
