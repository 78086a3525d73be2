"""Strict numeric parsing and exact half-up rounding on decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_ws

# An optional sign, digits with an optional point and fraction (at least one
# digit), and an optional exponent.  Thousands separators, percent signs,
# words, ``inf`` and ``nan`` are not numbers.
NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Wide exact type used by range checks, so that no rounding can move a value
# across a bound.
EXACT_DECIMAL = "decimal(38,18)"
# For numbers below 10,000 that differ from a bound only beyond 18 decimals.
FINE_DECIMAL = "decimal(38,34)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_text(c: Column | str, stripped: bool = False) -> Column:
    """Stripped text when it is a plain number, else null."""
    s = _col(c) if stripped else strip_ws(_col(c))
    return F.when(s.rlike(NUMERIC_TEXT), s)


def parse_decimal(c: Column | str, dtype: str, stripped: bool = False) -> Column:
    """Parse text as a decimal of ``dtype``, rounding half-up to its scale.

    Null when the text is not a plain number or does not fit the type.
    """
    return numeric_text(c, stripped).try_cast(dtype)


def parse_exact(c: Column | str, stripped: bool = False) -> Column:
    """Parse text as a wide decimal for comparisons against bounds."""
    return numeric_text(c, stripped).try_cast(EXACT_DECIMAL)


def parse_double(c: Column | str, stripped: bool = False) -> Column:
    """Parse text as a double; used only where the exact form overflows."""
    return numeric_text(c, stripped).try_cast("double")


def half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half-up to ``places`` decimals, exactly.

    Spark's decimal division keeps only 6 to 10 fractional digits, and rounding
    that result a second time can be off by one unit in the last place.  The
    rounded quotient is instead ``floor((2|n|·10^k + |d|) / (2|d|)) / 10^k``
    with the sign of ``n/d``; the floor of a non-negative decimal quotient is
    taken as ``(a - a % b) / b``, which is exact.  Operands should be decimals
    (or integers) of at most 31 digits, so that no intermediate type loses
    scale; literals are decimals of minimal precision for the same reason.
    A zero or null denominator gives null.

    That takes long for each row, so doubles are tried first.  They decide if the quotient in units of the
    last place is below 10^8 and not within 0.001 of a half, far more than the error of a double there.
    """
    n = numerator
    d = denominator
    rough = F.try_divide(n.cast("double"), d.cast("double")) * F.lit(float(10**places))
    units = F.abs(rough)
    clear = (units < 1e8) & (F.abs(units - F.floor(units) - 0.5) > 1e-3)
    near = F.signum(rough) * F.floor(units + 0.5)
    a = F.abs(n) * F.lit(Decimal(2 * 10**places)) + F.abs(d)
    b = F.abs(d) * F.lit(Decimal(2))
    floor_quotient = ((a - a % b) / b).cast("decimal(38,0)")
    magnitude = floor_quotient * F.lit(Decimal(1).scaleb(-places))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    result = f"decimal(38,{places})"
    return (F.when(clear, (near.cast("decimal(9,0)") * F.lit(Decimal(1).scaleb(-places))).cast(result))
            .when(d != 0, signed.cast(result)))


def round_half_up(c: Column, places: int) -> Column:
    """Round a decimal half-up to ``places`` decimals as ``decimal(38, places)``."""
    return F.round(c, places).cast(f"decimal(38,{places})")


def money(c: Column) -> Column:
    """Money figure: half-up to 2 places."""
    return round_half_up(c, 2)
