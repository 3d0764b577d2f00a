"""Safe numeric conversion and arithmetic as Spark column expressions.

Under ANSI mode a malformed or overflowing value makes a strict cast fail the whole job. These
helpers give NULL for such values instead, and keep all work inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding white space, an optional sign and ASCII digits only.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Optional surrounding white space, an optional sign, digits and optional decimals.
DECIMAL_TEXT = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"

_INT_TYPES = {"tinyint", "smallint", "int", "bigint"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c, to: str = "int") -> Column:
    """Read integer text as ``to``; anything else (``'NA'``, ``''``, ``'12.5'``) or an overflow is NULL."""
    digits = F.regexp_extract(_col(c).cast("string"), INTEGER_TEXT, 1)
    return F.when(digits != "", digits).try_cast(to)


def decimal_text(c, to: str = "double") -> Column:
    """Read signed decimal text as ``to`` (a double by default); other text is NULL."""
    digits = F.regexp_extract(_col(c).cast("string"), DECIMAL_TEXT, 1)
    return F.when(digits != "", digits).try_cast(to)


def safe_cast(c, to: str) -> Column:
    """Cast that yields NULL on malformed or out-of-range input (``try_cast``)."""
    return _col(c).try_cast(to)


def strict_cast(c, to: str) -> Column:
    """Cast that fails the query on malformed input under ANSI mode."""
    return _col(c).cast(to)


def coerce_numeric(c) -> Column:
    """Text used in arithmetic, read as a double (NULL when it is not a number)."""
    return _col(c).try_cast("double")


def narrow_integer(c, to: str = "smallint") -> Column:
    """Integer or integer text narrowed to ``to``; NULL when malformed or out of range."""
    col = _col(c)
    return integer_text(col, to)


def wrap_to_smallint(c) -> Column:
    """The legacy (non-ANSI) integral cast to SMALLINT: keep the low 16 bits as two's complement.

    ``70000`` gives ``4464``. Written with integer arithmetic so it does not depend on the
    session's ANSI setting.
    """
    low = F.pmod(_col(c).cast("bigint"), F.lit(65536))
    return F.when(low >= 32768, low - 65536).otherwise(low).cast("smallint")


def safe_div(a, b) -> Column:
    """Integral division truncated toward zero; NULL when either side is NULL, ``b`` is 0, or the
    result is no BIGINT (the smallest BIGINT divided by -1)."""
    num = _col(a).cast("bigint")
    den = _col(b).cast("bigint")
    exact = (num - F.try_mod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return F.when(den != 0, exact.try_cast("bigint"))


def safe_divide(a, b) -> Column:
    """``a / b`` as a double; NULL for a zero or NULL divisor."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def safe_mod(a, b) -> Column:
    """``a % b``; NULL for a zero divisor."""
    return F.try_mod(_col(a), _col(b))


def round_half_up(c, places: int) -> Column:
    """Round half away from zero on the decimal value (Spark ``round``)."""
    return F.round(_col(c), places)


def round_half_even(c, places: int) -> Column:
    """Round half to even (banker's rounding, Spark ``bround``)."""
    return F.bround(_col(c), places)


def mean_half_up(total, count) -> Column:
    """``total / count`` rounded half away from zero to 2 places, as a double; NULL without a count.

    ``total`` is a DECIMAL(38,18). Whole part and fraction are divided apart, as exact integers, so that
    neither a large sum overflows nor the mean is rounded twice.
    """
    size, n = F.abs(_col(total)), _col(count).cast("decimal(15,0)")
    hundreds = F.floor(size).cast("decimal(23,0)") * 100
    rest = hundreds % n
    fraction = size % F.lit(1)
    unit = F.lit(10 ** 18).cast("decimal(19,0)")
    top = (((rest * 2 + n + fraction * 200).cast("decimal(38,18)")) * unit).cast("decimal(38,0)")
    bottom = (n * 2 * unit).cast("decimal(38,0)")
    whole = ((hundreds - rest) / n).cast("decimal(38,0)") + ((top - top % bottom) / bottom).cast("decimal(38,0)")
    return F.when(n > 0, F.signum(_col(total)) * whole.cast("double") / 100)


def ratio(num, den, places: int = 4, empty: float = 1.0) -> Column:
    """``num / den`` for non-negative integer counts, rounded half up to ``places``;
    ``empty`` when ``den`` is 0.

    Computed with integer arithmetic only, ``floor((2 * num * 10^places + den) / (2 * den))``,
    so no intermediate rounding can move a value across a rounding boundary.
    """
    scale = 10 ** places
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = n * (2 * scale) + d
    b = d * 2
    q = (a - F.pmod(a, b)) / b
    return F.when(d == 0, F.lit(empty)).otherwise((q.cast("decimal(38,0)") / scale)
                                                  .cast("double"))
