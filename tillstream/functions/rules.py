"""Validation rules shared by batch and streaming jobs.

A rule is a boolean expression that is true when an event violates it. Missing and non-finite values
each have a dedicated rule and are ignored by the others, so one bad value is not reported several
times.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.money import (
    differs_from_line_total,
    finite_or_null,
    is_finite,
    line_total,
)

# Fields required to record a purchase.
REQUIRED_FIELDS = (
    "event_id",
    "timestamp",
    "customer_id",
    "product_category",
    "quantity",
    "unit_price",
    "total_amount",
    "currency",
)
FRACTIONAL_FIELDS = ("unit_price", "total_amount", "discount_percentage")

# Timestamps with date, time and offset: the producers' wire format and the broader ISO-8601 format.
WIRE_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)
ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


@dataclass(frozen=True)
class ValidationLimits:
    """Business constraints used to validate purchases."""

    required_fields: tuple[str, ...] = REQUIRED_FIELDS
    currency: str = "USD"
    max_quantity: int = 5
    max_discount: float = 25.0
    # Producers that compute prices in floating point can be one cent off the exact total.
    amount_tolerance: Decimal = Decimal("0.01")
    timestamp_layout: str = WIRE_TIMESTAMP_PATTERN


DEFAULT_LIMITS = ValidationLimits()


def any_violated(rules: Iterable[Column]) -> Column:
    """Return whether any rule is violated; never null."""
    return F.coalesce(reduce(or_, rules, F.lit(False)), F.lit(False))


def violated_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the violated rules, in the order given."""
    return F.concat_ws(
        ",", *[F.when(violated, name) for name, violated in rules.items()]
    )


def missing_fields(limits: ValidationLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    return {name: F.isnull(name) for name in limits.required_fields}


def has_non_finite_number() -> Column:
    return any_violated(~is_finite(F.col(name)) for name in FRACTIONAL_FIELDS)


def expected_amount() -> Column:
    """Compute the expected total from the event's quantity, unit price and discount."""
    return line_total(
        F.col("quantity"), F.col("unit_price"), F.col("discount_percentage")
    )


def amount_mismatch(limits: ValidationLimits = DEFAULT_LIMITS) -> Column:
    """Return whether the recorded and expected totals differ by more than the tolerance."""
    inputs = [F.col(name) for name in ("total_amount", "quantity", "unit_price")]
    inputs.append(F.coalesce("discount_percentage", F.lit(0.0)))
    all_finite = reduce(and_, [is_finite(value.cast("double")) for value in inputs])
    is_mismatch = differs_from_line_total(*inputs, limits.amount_tolerance)
    return F.coalesce(all_finite & is_mismatch, F.lit(False))


def invalid_value_rules(limits: ValidationLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return the rules for values that make a purchase invalid."""
    return {
        "quantity_not_positive": F.col("quantity") <= 0,
        "price_not_positive": finite_or_null(F.col("unit_price")) <= 0,
        "total_not_positive": finite_or_null(F.col("total_amount")) <= 0,
        f"currency_not_{limits.currency.lower()}": F.col("currency") != limits.currency,
    }


def anomaly_rules(limits: ValidationLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return the rules that flag anomalous values for review.

    Requires the category's ``min_price`` and ``max_price`` columns.
    """
    price = finite_or_null(F.col("unit_price"))
    discount = finite_or_null(F.col("discount_percentage"))
    return {
        "quantity_too_high": F.col("quantity") > limits.max_quantity,
        "discount_out_of_range": ~discount.between(0, limits.max_discount),
        "price_out_of_band": ~price.between(F.col("min_price"), F.col("max_price")),
    }


def timestamp_error(limits: ValidationLimits = DEFAULT_LIMITS) -> Column:
    """Return the timestamp's error type, or null if the timestamp is valid or missing.

    ``format`` means it does not match the required date, time and offset format. ``impossible``
    means it matches but is not a valid point in time.
    """
    text = F.col("timestamp")
    is_unparseable = text.isNotNull() & text.try_cast("timestamp_ltz").isNull()
    is_malformed = ~text.rlike(limits.timestamp_layout)
    return F.when(is_malformed, "format").when(is_unparseable, "impossible")


def is_discounted() -> Column:
    return F.coalesce(finite_or_null(F.col("discount_percentage")) > 0, F.lit(False))
