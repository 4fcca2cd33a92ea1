"""SQL expressions for rounding, clamping and deterministic, order-independent sums."""

from holdfast.functions.sql import case_when


def finite_or_null(value: str) -> str:
    """Cast the value to double, replacing NaN and infinities with null."""
    return f"IF(abs(DOUBLE({value})) < DOUBLE('inf'), DOUBLE({value}), NULL)"


def clamp(value: str, lower: str, upper: str) -> str:
    """Clamp the value to its bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return case_when(
        [(f"{value} < {lower}", lower), (f"{value} > {upper}", upper)], otherwise=value
    )


def round_half_even(value: str, decimals: int) -> str:
    """Scale in double precision, round half to even and scale back, so 1.015 gives 1.01."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals})"


def round_six_decimals(value: str) -> str:
    """Round to six decimals, skipping magnitudes of 2^33 and up, where doubles lack that precision."""
    return f"IF(abs({value}) < {2**33}, {round_half_even(value, 6)}, {value})"


def split_amount(value: str) -> tuple[str, str]:
    """Round the value to six decimals and split it into whole units and millionths.

    Both parts are integers, so their sums do not depend on partitioning and use fast primitive
    arithmetic instead of decimals.
    """
    return f"rint({value})", f"BIGINT(rint((({value}) - rint({value})) * 1e6))"


def combine_amount(units: str, millionths: str) -> str:
    """Recombine the summed parts from :func:`split_amount` into a single amount."""
    return f"(({units} * 1e6 + {millionths}) / 1e6)"


def exact_sum(value: str) -> str:
    """Build an aggregate that sums the values rounded to six decimals, or 0 if there are none."""
    units, millionths = split_amount(value)
    return f"coalesce({combine_amount(f'sum({units})', f'sum({millionths})')}, 0D)"
