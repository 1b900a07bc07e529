"""Serialize and deserialize events as keyed JSON topic records. Supports batch and streaming."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillstream.functions import payloads
from tillstream.functions.money import is_finite
from tillstream.functions.payloads import SENTINEL_FIELD, STRING_MARKER
from tillstream.schema import EVENT_SCHEMA, EVENT_FIELDS

_CORRUPT_RECORD_COLUMN = "~rejected text~"
_OPTIONS = {
    **payloads.STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_MAY_CONTAIN_NUMBERS_PATTERN = r'\A(?:[\[{"]|-?[\d.]++(?:E-?\d++)?\z)'
_JSON_TYPES = {BooleanType: "boolean", StructType: "object", ArrayType: "array"}


def encode_events(events: DataFrame, key_column: str = "customer_id") -> DataFrame:
    """Serialize each event into the ``key`` and ``value`` columns of a topic record.

    The value is UTF-8 JSON containing every event field, including nulls. An event without a
    customer gets a null key, so it can be assigned to any partition.
    """
    value = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.withColumns(
        {
            "key": F.nullif(F.col(key_column), F.lit("")).cast("binary"),
            "value": value.cast("binary"),
        }
    )


def decode_events(
    records: DataFrame,
    field_names: Sequence[str] | None = None,
    *,
    schema: StructType = EVENT_SCHEMA,
    with_faults: bool = False,
) -> DataFrame:
    """Parse each record's JSON ``value`` into typed columns, without dropping any records.

    Missing or mistyped fields are null, and a payload that is not exactly one JSON object yields
    all nulls. Pass ``field_names`` to let the parser skip all other fields.

    ``with_faults`` adds a ``faults`` struct with the error, if any, for the ``payload``
    (``empty``, ``unparseable``) and for each non-string field (``wrong_type``, ``not_finite``).
    """
    wanted = tuple(schema[name] for name in field_names or schema.fieldNames())
    decoded_columns = {field.name: F.col(f"_event.`{field.name}`") for field in wanted}
    if with_faults:
        decoded_columns["faults"] = _decode_errors(wanted)
    parsed = records.withColumn("_text", _payload_text()).select(
        "*", _parse_payload(wanted)
    )
    return parsed.withColumns(decoded_columns).drop("_text", "_event", "_tokens")


# Cache these large expressions because building each node requires a JVM call.
@cache
def _payload_text() -> Column:
    return payloads.append_sentinel(F.col("value"))


@cache
def _parse_payload(wanted: tuple[StructField, ...]) -> Column:
    """Parse ``_text`` into the typed ``_event`` struct, which is null for malformed payloads.

    The few payloads that fail typed parsing are reparsed as raw ``_tokens`` to distinguish type
    mismatches from syntax errors and non-finite numbers. The few that may have a number in a
    string field are also reparsed, to preserve the number's original formatting.
    """
    non_string_fields = _non_string_fields(wanted)
    corrupt_record_field = StructField(_CORRUPT_RECORD_COLUMN, StringType())
    typed_schema = StructType(
        [*wanted, StructField(SENTINEL_FIELD, LongType()), corrupt_record_field]
    )
    token_names = [SENTINEL_FIELD, *(field.name for field in non_string_fields)]
    token_schema = StructType(
        [
            *(StructField(STRING_MARKER + name, StringType()) for name in token_names),
            corrupt_record_field,
        ]
    )

    def reparse(event: Column) -> Column:
        tokens = F.from_json(
            payloads.mark_strings(event[_CORRUPT_RECORD_COLUMN]), token_schema, _OPTIONS
        )
        may_contain_numbers = F.lit(False)
        for string_value in _collect_string_fields(event, StructType(list(wanted))):
            may_contain_numbers |= string_value.rlike(_MAY_CONTAIN_NUMBERS_PATTERN)
        quoted_json = F.when(
            may_contain_numbers,
            payloads.quote_numbers(F.col("_text"), event[SENTINEL_FIELD]),
        )
        quoted_event = F.from_json(
            quoted_json, StructType(list(wanted)), payloads.STRICT_JSON_OPTIONS
        )
        return F.struct(
            event.alias("_event"),
            tokens.alias("_tokens"),
            quoted_event.alias("_spelled"),
        )

    def merge_parse_results(results: Column) -> Column:
        event = results["_event"]
        tokens = results["_tokens"]
        quoted_event = results["_spelled"]
        values = {name: event[name] for name in typed_schema.names}
        for field in wanted:
            name = field.name
            values[name] = _restore_raw_strings(
                values[name], quoted_event[name], field.dataType, event[SENTINEL_FIELD]
            )
        for field in non_string_fields:
            typed_value = values[field.name]
            token = tokens[STRING_MARKER + field.name]
            recovered_value = _recover_field_value(typed_value, token, field.dataType)
            values[field.name] = F.when(tokens.isNull(), typed_value).otherwise(
                recovered_value
            )
        corrected_event = F.struct(
            *(value.alias(name) for name, value in values.items())
        )
        # Any value parses as a token, so the second pass fails only on syntax errors.
        is_complete = event[SENTINEL_FIELD].eqNullSafe(
            payloads.sentinel_value(F.col("value"))
        )
        is_malformed = ~is_complete | tokens[_CORRUPT_RECORD_COLUMN].isNotNull()
        is_single_pass = tokens.isNull() & quoted_event.isNull()
        final_event = (
            F.when(is_malformed, None)
            .when(is_single_pass, event)
            .otherwise(corrected_event)
        )
        return F.struct(final_event.alias("_event"), tokens.alias("_tokens"))

    # Predicate pushdown copies projections into filters, but never generators. Exploding a
    # single-element array therefore avoids repeated parsing, regardless of downstream operations.
    first_pass = F.array(F.from_json("_text", typed_schema, _OPTIONS))
    return F.inline(F.transform(F.transform(first_pass, reparse), merge_parse_results))


def _collect_string_fields(value: Column, data_type: DataType) -> list[Column]:
    if isinstance(data_type, StructType):
        return [
            column
            for field in data_type
            for column in _collect_string_fields(value[field.name], field.dataType)
        ]
    return [value] if isinstance(data_type, StringType) else []


def _restore_raw_strings(
    typed_value: Column, quoted_value: Column, data_type: DataType, sentinel: Column
) -> Column:
    """Replace string values with those from the quoted-number parse, where available."""
    if isinstance(data_type, StringType):
        return F.coalesce(payloads.unquote_numbers(quoted_value, sentinel), typed_value)
    if isinstance(data_type, StructType):
        restored_fields = [
            _restore_raw_strings(
                typed_value[field.name],
                quoted_value[field.name],
                field.dataType,
                sentinel,
            ).alias(field.name)
            for field in data_type
        ]
        return F.when(typed_value.isNotNull(), F.struct(*restored_fields))
    return typed_value


def _non_string_fields(fields: Sequence[StructField]) -> list[StructField]:
    """Return the fields that can be mistyped. String fields accept any value as raw JSON."""
    return [field for field in fields if not isinstance(field.dataType, StringType)]


def _recover_field_value(
    typed_value: Column, token: Column, data_type: DataType
) -> Column:
    """Use the raw token to recover a field's value from a payload that failed typed parsing."""
    if isinstance(data_type, IntegralType):
        return token.try_cast(data_type)
    if isinstance(data_type, DoubleType):
        is_non_finite = token.isin(
            [STRING_MARKER + literal for literal in payloads.NON_FINITE_LITERALS]
        )
        non_finite_value = F.when(
            is_non_finite, payloads.strip_string_marker(token).try_cast(data_type)
        )
        return non_finite_value.when(payloads.json_type(token) == "number", typed_value)
    if type(data_type) in _JSON_TYPES:
        return F.when(
            payloads.json_type(token) == _JSON_TYPES[type(data_type)], typed_value
        )
    return typed_value


@cache
def _decode_errors(wanted: tuple[StructField, ...]) -> Column:
    failure_reason = F.when(F.length("value") > 0, "unparseable").otherwise("empty")
    payload_error = F.when(F.isnull("_event"), failure_reason).alias("payload")
    return F.struct(payload_error, *map(_field_error, _non_string_fields(wanted)))


def _field_error(field: StructField) -> Column:
    value = F.col("_event")[field.name]
    token = F.col("_tokens")[STRING_MARKER + field.name]
    error = F.when(
        token.isNotNull() & F.isnotnull("_event") & value.isNull(), "wrong_type"
    )
    if isinstance(field.dataType, DoubleType):
        error = error.when(~is_finite(value), "not_finite")
    return error.alias(field.name)
