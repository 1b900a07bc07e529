"""Exact money arithmetic.

Events store money as doubles, whose sums depend on row order. Each value is therefore rounded to
cents once, summed as a decimal and cast back to a double only for output.

No decimal type covers every finite double, so money is a struct whose value is the sum of two
fields: ``exact``, and an ``excess`` that is 0 unless extremely large amounts are involved. The
struct sorts by value without conversion.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

MONEY_TYPE = "struct<excess: double, exact: decimal(38,2)>"

# Leaves room for the ten digits of precision that Spark adds when summing decimals.
_DECIMAL_TYPE = "decimal(28,2)"
_EXACT_DECIMAL_LIMIT = 1e25

# Below this limit an amount in cents has at most 15 digits, so a double loses no precision.
_DOUBLE_PRECISION_LIMIT = 1e13

# Relative floating-point error bound for a product of a few doubles.
_ROUNDING_ERROR = 1e-15


def is_finite(value: Column) -> Column:
    """Return whether the value is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a numeric column, returning 0 instead of null if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide numeric columns as doubles without rounding; return null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def to_money(value: Column) -> Column:
    """Convert a double to money, rounding half-up to cents; return null if it is not finite."""
    return _exact_or_approximate(_fits_decimal(value), _to_decimal(value), value)


def base_amount(quantity: Column, unit_price: Column) -> Column:
    """Return the line amount before discount."""
    fits = _fits_decimal(unit_price) & _fits_decimal(quantity * unit_price)
    return _exact_or_approximate(
        fits, _exact_base_amount(quantity, unit_price), quantity * unit_price
    )


def line_total(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Return the line total after a percentage discount, rounded once to cents.

    A null ``discount`` is treated as 0.
    """
    return _exact_or_approximate(*_line_total(quantity, unit_price, discount))


def differs_from_line_total(
    recorded: Column,
    quantity: Column,
    unit_price: Column,
    discount: Column,
    tolerance: Decimal,
) -> Column:
    """Return whether a double differs from :func:`line_total` by more than ``tolerance``.

    Assumes finite inputs.
    """
    fits, exact, approx = _line_total(quantity, unit_price, discount)
    float_tolerance = F.greatest(
        F.abs(recorded) * _ROUNDING_ERROR, F.lit(float(tolerance))
    )
    exact_mismatch = F.abs(_to_decimal(recorded) - exact) > F.lit(tolerance)
    return F.when(fits & _fits_decimal(recorded), exact_mismatch).otherwise(
        F.abs(recorded - approx) > float_tolerance
    )


def total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum a money column over a group or window; return null if it has no non-null values."""
    sums = [F.sum(_to_column(amount)[field]) for field in ("excess", "exact")]
    return _money_struct(
        *(sums if over is None else [field_sum.over(over) for field_sum in sums])
    )


def total_or_zero(amount: Column | str, over: WindowSpec | None = None) -> Column:
    return zero_if_null(total(amount, over))


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.expr("named_struct('excess', 0D, 'exact', 0.00)"))


def subtract(left: Column | str, right: Column | str) -> Column:
    left, right = _to_column(left), _to_column(right)
    return _money_struct(left.excess - right.excess, left.exact - right.exact)


def negate(amount: Column | str) -> Column:
    return _money_struct(-_to_column(amount).excess, -_to_column(amount).exact)


def as_double(amount: Column | str) -> Column:
    return _to_column(amount).excess + _to_column(amount).exact.cast("double")


def mean(amount: Column | str, count: Column | str) -> Column:
    """Divide money by a count, returning an unrounded double."""
    return safe_divide(as_double(amount), _to_column(count))


def rounded_mean(amount: Column | str, count: Column | str) -> Column:
    """Divide money by a count, returning a double rounded to cents."""
    exact = rounded_ratio(_to_column(amount).exact, _to_column(count), 2)
    return F.when(_to_column(amount).excess == 0, exact.cast("double")).otherwise(
        mean(amount, count)
    )


def fraction_of(part: Column | str, whole: Column | str) -> Column:
    """Return the unrounded ratio of two money amounts."""
    return safe_divide(as_double(part), as_double(whole))


def percentage(part: Column | str, whole: Column | str, places: int) -> Column:
    """Return one money amount as a percentage of another, rounded to ``places`` decimals."""
    part, whole = _to_column(part), _to_column(whole)
    exact = rounded_ratio(part.exact * 100, whole.exact, places).cast("double")
    approx = F.round(fraction_of(part, whole) * 100, places)
    return F.when((part.excess == 0) & (whole.excess == 0), exact).otherwise(approx)


def rounded_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide a decimal exactly, rounding half away from zero.

    Decimal division already rounds to six places, and double rounding can give the wrong result
    near a tie. Subtracting the remainder first makes the division exact.
    """
    denominator = F.abs(divisor) * 2
    numerator = F.abs(dividend) * (2 * 10**places) + F.abs(divisor)
    magnitude = F.try_divide(
        numerator - F.try_mod(numerator, denominator), denominator * 10**places
    )
    return F.when((dividend < 0) == (divisor < 0), magnitude).otherwise(-magnitude)


def format_dollars(amount: Column | str) -> Column:
    """Format money as a dollar string, such as ``$1,234.50`` or ``$-3.00``."""
    amount = _to_column(amount)
    exact = F.format_number(amount.exact, 2)
    approx = F.format_number(as_double(amount), 2)
    return F.concat(F.lit("$"), F.when(amount.excess == 0, exact).otherwise(approx))


def format_amount(amount: Column | str) -> Column:
    """Format money as a plain numeric string, such as ``1234.50``."""
    return F.translate(format_dollars(amount), "$,", "")


def cast_money_columns_to_double(df: DataFrame) -> DataFrame:
    """Cast every money column to a double for final output."""
    money_columns = [
        field.name for field in df.schema if _is_money_type(field.dataType)
    ]
    return df.withColumns({name: as_double(name) for name in money_columns})


def _is_money_type(data_type: DataType) -> bool:
    return isinstance(data_type, StructType) and data_type.names == ["excess", "exact"]


def _money_struct(excess: Column, exact: Column) -> Column:
    return F.when(
        excess.isNotNull(), F.struct(excess.alias("excess"), exact.alias("exact"))
    )


def _exact_or_approximate(fits: Column, exact: Column, approx: Column) -> Column:
    exact_money = F.struct(F.lit(0.0).alias("excess"), exact.alias("exact"))
    approx_money = F.struct(
        approx.alias("excess"), F.lit(0).cast(_DECIMAL_TYPE).alias("exact")
    )
    return F.when(fits, exact_money).when(is_finite(approx), approx_money)


def _fits_decimal(value: Column) -> Column:
    return F.abs(value) < _EXACT_DECIMAL_LIMIT


def _to_decimal(value: Column) -> Column:
    """Convert a double to a decimal with two places.

    Spark casts doubles to decimals via strings. Nearly all amounts are already whole cents, so
    they take a fast path through an integer instead.
    """
    cents = F.rint(value * 100)
    is_whole_cents = (cents / 100 == value) & (F.abs(value) < _DOUBLE_PRECISION_LIMIT)
    from_cents = (cents.cast("long") * F.lit(Decimal("0.01"))).cast(_DECIMAL_TYPE)
    return F.when(is_whole_cents, from_cents).otherwise(value.try_cast(_DECIMAL_TYPE))


def _exact_base_amount(quantity: Column, unit_price: Column) -> Column:
    return F.try_multiply(quantity, _to_decimal(unit_price)).try_cast(_DECIMAL_TYPE)


def _line_total(
    quantity: Column, unit_price: Column, discount: Column
) -> tuple[Column, Column, Column]:
    """Return whether the total fits a decimal, the exact total and its floating-point estimate."""
    discount = F.coalesce(discount, F.lit(0.0))
    total_cents = F.try_multiply(
        _exact_base_amount(quantity, unit_price), 100 - _to_decimal(discount)
    )
    exact = F.try_multiply(total_cents, F.lit(Decimal("0.01"))).try_cast(_DECIMAL_TYPE)
    upper_bound = quantity * unit_price * (1 + F.abs(discount) / 100)
    approx = quantity * (F.round(unit_price, 2) * ((100 - F.round(discount, 2)) / 100))
    return (
        _fits_decimal(unit_price)
        & _fits_decimal(discount)
        & _fits_decimal(upper_bound),
        exact,
        approx,
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
