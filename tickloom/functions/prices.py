"""Exact fixed-point price arithmetic.

Mean prices often fall on half a cent, where floating-point rounding depends on row order.
Summing integer micros (millionths) gives deterministic results regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column, int_divide

_MICROS_PER_CENT = 10_000
_SUM_SPLIT_BASE = 1_000_000_000


def price_micros(price: ColumnOrName) -> Column:
    """Convert a price to integer micros. Return null for NaN and magnitudes of 1e12 or more.

    Typical prices convert losslessly in floating point. The rest fall back to slower decimal arithmetic.
    """
    price = as_column(price)
    magnitude = F.abs(price)
    scaled = F.rint(price * 1e6)
    is_lossless = (magnitude < 1e9) & (scaled / 1e6 == price)
    decimal_micros = price.cast("decimal(18, 6)") * 1_000_000
    return F.when(is_lossless, scaled.cast("long")).when(
        magnitude < 1e12, decimal_micros.cast("long")
    )


def price_sums(micros: ColumnOrName) -> dict[str, Column]:
    """Return partial aggregates for a mean, additive across loads. The sum is split in two to avoid overflow."""
    return {
        "price_upper": F.sum(int_divide(micros, _SUM_SPLIT_BASE)),
        "price_lower": F.sum(as_column(micros) % _SUM_SPLIT_BASE),
        "price_count": F.count(micros),
    }


def mean_cents(price_upper: Column, price_lower: Column, price_count: Column) -> Column:
    """Compute the mean from ``price_sums`` in integer cents, rounded half away from zero; null if there are no prices.

    Decimal arithmetic is much slower, so it is used only when the combined sum could overflow 64 bits.
    """

    def compute_rounded_mean(upper: Column) -> Column:
        mean_micros = int_divide(
            upper * _SUM_SPLIT_BASE + price_lower, F.greatest(price_count, F.lit(1))
        )
        # Round half away from zero by subtracting the whole-cent count from the half-cent count.
        return int_divide(mean_micros, _MICROS_PER_CENT // 2) - int_divide(
            mean_micros, _MICROS_PER_CENT
        )

    fits_in_long = F.abs(price_upper) + price_count < 2**63 // _SUM_SPLIT_BASE
    return F.when(fits_in_long, compute_rounded_mean(price_upper)).otherwise(
        compute_rounded_mean(price_upper.cast("decimal(20, 0)"))
    )


def avg_cents(micros: ColumnOrName) -> Column:
    """Aggregate ``price_micros`` values into their exact mean, rounded to integer cents."""
    return mean_cents(**price_sums(micros))


def log_basis_points(relative_change: ColumnOrName) -> Column:
    """Convert a non-negative relative price change to basis points and apply ``log1p``."""
    return F.log1p(as_column(relative_change) * 10_000)
