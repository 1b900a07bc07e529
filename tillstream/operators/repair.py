"""Repairs for quarantined records that can be corrected unambiguously."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstream.functions.rules import (
    DEFAULT_LIMITS,
    FRACTIONAL_FIELDS,
    ValidationLimits,
    any_violated,
    violated_rule_names,
)
from tillstream.operators.codec import decode_events, encode_events
from tillstream.operators.quality import validate
from tillstream.schema import EVENT_SCHEMA, EVENT_FIELDS

# Maps producers' field aliases to canonical names. The schema drift profile reveals new aliases.
RENAMED_FIELDS = {"totalAmount": "total_amount", "Currency": "currency"}

# Unambiguous value formats. A point followed by three digits could be a thousands separator.
_COERCION_PATTERNS = {
    "quantity": r"\A(-?\d+)(?:\.00?)?\z",
    "is_new_customer": r"\A(true|false|yes|no|1|0)\z",
    **dict.fromkeys(FRACTIONAL_FIELDS, r"\A(-?\d+(?:\.\d\d?)?)\z"),
}
_DATETIME_PATTERN = r"\A *(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d(?:\.\d{1,6})?)"


def repair(
    quarantine: DataFrame,
    renamed_fields: Mapping[str, str] = RENAMED_FIELDS,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Rewrite the quarantined records that pass validation after a fixed set of repairs.

    ``repairs`` lists those applied: ``renamed_field``, ``retyped_value`` for a quoted number or
    boolean or an integer quantity with a decimal point, and ``timestamp_layout`` for a space
    instead of the T or a missing offset (treated as UTC). A repaired record has empty
    ``violations`` and can be published with its new ``key`` and ``value``. No value is guessed,
    altered or dropped: all other records keep their payload and violations. ``quarantined_for``
    always holds the original violations.
    """
    records = quarantine.withColumnRenamed("violations", "quarantined_for")
    events = _with_raw_values(records, [*_COERCION_PATTERNS, *renamed_fields])

    coerced_values = {
        name: _coerce_raw_value(name, name) for name in _COERCION_PATTERNS
    }
    alias_values = [
        (name, alias, _coerce_raw_value(name, alias))
        for alias, name in renamed_fields.items()
    ]
    timestamp = F.regexp_replace("timestamp", rf"{_DATETIME_PATTERN} *\z", "$1T$2Z")
    timestamp = F.regexp_replace(timestamp, rf"{_DATETIME_PATTERN}(\S+) *\z", "$1T$2$3")
    repairs = {
        "renamed_field": any_violated(
            F.isnull(name) & coerced.isNotNull() for name, _, coerced in alias_values
        ),
        "retyped_value": any_violated(
            _has_decode_error(name) for name in coerced_values
        ),
        "timestamp_layout": timestamp != F.col("timestamp"),
    }
    ambiguity_checks = [_has_decode_error("payload"), _has_decode_error("location")]
    ambiguity_checks += [
        _has_decode_error(name) & coerced.isNull()
        for name, coerced in coerced_values.items()
    ]
    events = events.withColumns(
        {
            **{
                name: F.coalesce(name, coerced)
                for name, coerced in coerced_values.items()
            },
            "timestamp": timestamp,
            "repairs": violated_rule_names(repairs),
            "original": F.struct("key", "value"),
        }
    )
    for name, alias, coerced in alias_values:
        events = events.withColumn(name, F.coalesce(name, coerced))
        values_match = F.coalesce(coerced == F.col(name), F.lit(False))
        ambiguity_checks.append(F.col("spellings")[alias].isNotNull() & ~values_match)

    encoded = encode_events(events).withColumn(
        "doubtful", any_violated(ambiguity_checks)
    )
    validated = validate(
        encoded.select(*records.columns, "original", "repairs", "doubtful"), limits
    )
    is_repaired = (
        ~F.col("doubtful") & (F.col("repairs") != "") & (F.col("violations") == "")
    )
    fallbacks = {
        "key": F.col("original.key"),
        "value": F.col("original.value"),
        "violations": F.col("quarantined_for"),
        "repairs": F.lit(""),
    }
    output_cols = {
        name: F.when(is_repaired, F.col(name)).otherwise(fallback)
        for name, fallback in fallbacks.items()
    }
    return validated.withColumns(output_cols).select(
        *records.columns, "violations", "repairs"
    )


def _with_raw_values(records: DataFrame, field_names: list[str]) -> DataFrame:
    """Decode records, adding errors in ``faults`` and the given fields' raw text in ``spellings``."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in field_names]
    )
    raw_df = decode_events(records, schema=string_schema)
    raw_df = raw_df.select(*records.columns, F.struct(*field_names).alias("spellings"))
    decoded = decode_events(raw_df, with_faults=True)
    return decoded.select(*raw_df.columns, *EVENT_FIELDS, "faults")


def _coerce_raw_value(target_field: str, source_field: str) -> Column:
    """Cast the raw ``source_field`` to the type of ``target_field``; null if invalid or ambiguous."""
    raw_value = F.col("spellings")[source_field]
    if target_field not in _COERCION_PATTERNS:
        return raw_value
    return F.regexp_extract(raw_value, _COERCION_PATTERNS[target_field], 1).try_cast(
        EVENT_SCHEMA[target_field].dataType
    )


def _has_decode_error(field_name: str) -> Column:
    return F.col("faults")[field_name].isNotNull()
