"""Exact price arithmetic and number formatting.

Averages of two-decimal prices often fall exactly on half a cent, where floating-point error decides
the rounding. Prices are therefore summed as integer millionths ("micros"), which also makes sums
independent of partitioning. Doubles represent these integers exactly for prices up to 10^9, never
overflow, and are several times faster than high-precision decimals.
"""

import math

_LIMB_BASE = f"{2**20}D"


def is_finite(value: str) -> str:
    """Return true for a finite double, false for NaN and infinities, and null for null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def clip(value: str, low: str | float, high: str | float) -> str:
    """Clamp the value to [low, high], preserving nulls."""
    return f"IF({value} IS NULL, NULL, least(greatest({value}, double({low})), double({high})))"


def to_micros(price: str) -> str:
    """Convert a price to integer micros, rounding its shortest decimal representation half away from zero."""
    floor_micros = f"rint(abs({price}) * 1e6 - 0.5D)"
    return f"(signum({price}) * ({floor_micros} + double(abs({price}) >= ({floor_micros} + 0.5D) / 1e6)))"


def from_micros(amount: str) -> str:
    """Convert micros back to price units."""
    return f"({amount} / 1e6)"


def round_to_micros(price: str) -> str:
    """Round a price as in `to_micros`. Magnitudes of 10^9 or more have no excess decimals and are unchanged."""
    return f"IF(abs({price}) < 1e9, {from_micros(to_micros(price))} + 0D, {price})"


def split_limbs(amount: str) -> tuple[str, str]:
    """Split an integer into a multiple of 2^20 and a small remainder.

    Summed separately, the two limbs stay exact up to a total of about 10^22.
    """
    high_limb = f"(rint(({amount}) / {_LIMB_BASE}) * {_LIMB_BASE})"
    return high_limb, f"(({amount}) - {high_limb})"


def round_ratio(ratio: str) -> str:
    """Round a ratio of exact integers to the nearest integer, with ties away from zero.

    Floating-point error can leave an exact half short by a few parts in 10^16. Scaling up by one
    part in 10^15 corrects this without affecting any other ratio whose numerator is below 10^14.
    """
    return f"(rint(({ratio}) * 1.000000000000001D) + 0D)"


def decay_weight(decay_factor: float, steps: str) -> str:
    """Raise a decay factor below 1 to the power of `steps`, skipping the expensive `pow` for results below 10^-60."""
    max_steps = math.ceil(-60 / math.log10(decay_factor)) if decay_factor else 1
    return f"IF({steps} < {max_steps}, pow({decay_factor!r}D, {steps}), 0D)"


def format_plain_decimal(value: str) -> str:
    """Format a finite double as its shortest round-trip decimal without an exponent, e.g. 150.0 or 12.345."""
    magnitude = f"abs({value})"
    # Java's string form of a double is not always the shortest, so try each precision until one round-trips.
    scientific = (
        f"filter(transform(sequence(0, 16), n -> format_string(concat('%.', n, 'e'), {magnitude})), "
        f"text -> double(text) = {magnitude})[0]"
    )
    parts = (
        f"transform(array(split({scientific}, 'e')), "
        "p -> named_struct('digits', replace(p[0], '.', ''), 'point', int(p[1]) + 1))"
    )
    plain_decimal = f"""transform({parts}, p -> CASE
        WHEN p.point <= 0 THEN concat('0.', repeat('0', -p.point), p.digits)
        WHEN p.point >= length(p.digits) THEN concat(rpad(p.digits, p.point, '0'), '.0')
        ELSE concat(left(p.digits, p.point), '.', substr(p.digits, p.point + 1)) END)[0]"""
    return (
        f"IF(length(string({value})) <= 15 AND NOT contains(string({value}), 'E'), string({value}), "
        f"concat(IF({value} < 0, '-', ''), {plain_decimal}))"
    )
