"""Round doubles by their exact binary value.

Spark's ``round`` and ``bround`` use a double's shortest decimal representation, so they treat
2.675 as a tie although the stored value is 2.67499999... These expressions round the stored
value itself, using floating-point arithmetic without any string formatting.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Powers of ten up to 10**10 have at most 24 significant bits, which keeps the products below exact.
MAX_DECIMALS = 10
# Amounts of this magnitude or larger are treated as sentinel or corrupt values.
VALID_AMOUNT_LIMIT = 1e12


def _scale_and_round(value: Column, scale: float) -> Column:
    """Round ``value * scale`` half-even to an integer, as if the multiplication were exact.

    Floating-point error only matters when the product is exactly halfway between two integers. In that case the
    value is split into high and low parts whose products are exact, and the sign of the residual breaks the tie.
    """
    product = value * scale
    nearest = F.rint(product)
    high = value.cast("float").cast("double")
    residual = (high * scale - product) + (value - high) * scale
    return F.when(
        F.abs(product - nearest) == 0.5, F.rint(product + F.signum(residual) * 0.25)
    ).otherwise(nearest)


def round_exact(value: Column, decimals: int = 2) -> Column:
    """Round half-even on the exact binary value: 2.675 gives 2.67 and 0.125 gives 0.12.

    Null, NaN, infinities and values too large to have that precision are returned unchanged.
    """
    if not 0 <= decimals <= MAX_DECIMALS:
        raise ValueError(
            f"decimals must lie between 0 and {MAX_DECIMALS}, not {decimals}"
        )
    scale = 10.0**decimals
    return F.when(
        F.abs(value) < 2.0**53 / scale, _scale_and_round(value, scale) / scale
    ).otherwise(value)


def exact_decimal(amount: Column, decimals: int) -> Column:
    """Convert a valid amount to an 18-digit decimal with a scale of 1 to 6, rounding half-even on its exact value."""
    fraction = amount % 1
    units = _scale_and_round(fraction, 10.0**decimals).cast("decimal(7, 0)")
    rounded = (amount - fraction).cast("bigint") + units * F.lit(
        Decimal(1).scaleb(-decimals)
    )
    return F.when(is_valid_amount(amount), rounded.cast(f"decimal(18, {decimals})"))


def exceeds_tolerance(left: Column, right: Column, tolerance: Decimal) -> Column:
    """Check whether two decimals differ by more than ``tolerance``.

    The result is null if either is null or the difference overflows 38 digits. Spark loses a digit when subtracting
    maximum-precision decimals, so the integer and fractional parts are subtracted separately.
    """
    high = F.when(left > right, left).otherwise(right)
    low = F.when(left > right, right).otherwise(left)
    int_tolerance = F.lit(Decimal(int(tolerance)))
    frac_tolerance = F.lit(tolerance - int(tolerance))
    excess = F.try_subtract(F.try_subtract(F.floor(high), F.floor(low)), int_tolerance)
    frac_diff = F.pmod(high, F.lit(1)) - F.pmod(low, F.lit(1))
    return F.when(
        excess.between(0, 1), excess.cast("decimal(1, 0)") + frac_diff > frac_tolerance
    ).otherwise(excess > 0)


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. NaN fails the check because Spark orders it above every number."""
    return F.abs(value) < float("inf")


def is_valid_amount(amount: Column) -> Column:
    """Check whether the amount is within the valid range for monetary sums."""
    return F.abs(amount) < VALID_AMOUNT_LIMIT


def to_cents(amount: Column) -> Column:
    """Convert the amount to integer cents so that sums are exact; null if the amount is invalid."""
    return F.when(
        is_valid_amount(amount), _scale_and_round(amount, 100.0).cast("bigint")
    )
