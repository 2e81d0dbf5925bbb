"""Exact half-up rounding.

Telemetry values are decimals stored in doubles (volts with 2 places, kW with
3, kWh with 5).  Summing or averaging the doubles and rounding the binary
result lets summation order and representation error decide ties such as
``230.00 V * 15.65 A / 1000 = 3.5995 -> 3.600``.  Every rounded measure here
is instead computed on the exact decimal value: inputs are cast to DECIMAL
(Spark converts a double through its shortest decimal string, which is the
value the producer wrote), sums are exact DECIMAL sums, and a quotient is
rounded with integer arithmetic, ``q = (2|n| + d) div 2d``.  Ties round away
from zero ("half up"), the convention the downstream reports use.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale used when a value of unknown decimal places enters a quotient; every
# measure in the feeds has at most 5 places, so 10 keeps them exact.
_QUOTIENT_SCALE = 10
_WIDE = DecimalType(38, 0)


def as_decimal(col: Column | str, scale: int = 8, precision: int = 24) -> Column:
    """Exact decimal value of a double column (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(precision, scale))


def round_half_up(col: Column, digits: int) -> Column:
    """Round an exact DECIMAL column half up and return a double."""
    return F.round(col, digits).cast("double")


def _scaled_integer(col: Column) -> Column:
    """``col * 10**_QUOTIENT_SCALE`` as an exact integral DECIMAL(38, 0)."""
    dec = col.cast(DecimalType(38, _QUOTIENT_SCALE))
    return (dec * F.lit(10**_QUOTIENT_SCALE)).cast(_WIDE)


def ratio_half_up(numerator: Column, denominator: Column, digits: int) -> Column:
    """``round(numerator / denominator, digits)`` on exact decimals, half up.

    Both operands may be integral, DECIMAL or double columns holding decimal
    values.  Returns null when either operand is null or the denominator is 0.
    """
    n = _scaled_integer(numerator) * F.lit(10**digits).cast(_WIDE)
    d = _scaled_integer(denominator)
    sign = F.signum(n) * F.signum(d)
    two_d = F.abs(d) * F.lit(2).cast(_WIDE)
    q = F.call_function("div", F.abs(n) * F.lit(2).cast(_WIDE) + F.abs(d), two_d)
    value = (sign * q.cast("double")) / F.lit(float(10**digits))
    return F.when(d != 0, value + F.lit(0.0))  # no negative zero


# ---------------------------------------------------------------------------
# Scaled-integer fast path.
#
# Aggregating DECIMAL columns keeps a java.math.BigDecimal per group and per
# row, several times slower than 64-bit arithmetic.  The hot aggregations
# therefore sum each measure as an exact count of 10**-scale units in a
# long: ``rint(x * 10**scale)`` recovers the decimal a producer wrote as long
# as the value has at most ``scale`` decimal places (the feeds carry 2 to 5)
# and the division below rounds the exact integer ratio half up.
# ---------------------------------------------------------------------------


def exact_units(col: Column | str, scale: int) -> Column:
    """Value of a decimal-valued double as a long count of ``10**-scale`` units.

    A value with more than ``scale`` decimal places stops the job: rounding it
    here would change sums without a sign.
    """
    c = F.col(col) if isinstance(col, str) else col
    units = c * F.lit(float(10**scale))
    whole = F.rint(units)
    # Binary noise of a decimal value stays far below a thousandth of a unit.
    finer = F.abs(units - whole) > F.lit(1e-3)
    return F.when(finer, F.raise_error(F.lit(f"value with more than {scale} decimal places")).cast("long")).otherwise(whole.cast("long"))


def units_ratio_half_up(
    a: Column, a_scale: int, b: Column, b_scale: int, digits: int
) -> Column:
    """``round((a / 10**a_scale) / (b / 10**b_scale), digits)``, half up, as double.

    ``a`` and ``b`` are long columns of scaled units (``b_scale`` 0 for a
    count).  Null when either is null or ``b`` is 0.
    """
    shift = b_scale + digits - a_scale
    num = a.cast("long")
    den = b.cast("long")
    if shift >= 0:
        num = num * F.lit(10**shift)
    else:
        den = den * F.lit(10 ** (-shift))
    q = F.call_function(
        "div", F.abs(num) * F.lit(2) + F.abs(den), F.abs(den) * F.lit(2)
    )
    sign = F.signum(num) * F.signum(den)
    return F.when(den != 0, sign * q.cast("double") / F.lit(float(10**digits)) + F.lit(0.0))
