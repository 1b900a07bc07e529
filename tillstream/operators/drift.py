"""Detect schema drift between raw payloads and the fixed event schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import payloads
from tillstream.functions.evaluation import prevent_filter_pushdown
from tillstream.functions.payloads import STRING_MARKER
from tillstream.schema import EVENT_SCHEMA, EVENT_FIELDS

_JSON_TYPE_BITS = {"array": 1, "boolean": 2, "number": 4, "object": 8, "string": 16}

_NESTED_FIELD = "location"
KNOWN_PATHS = (
    *EVENT_FIELDS,
    *(f"{_NESTED_FIELD}.{name}" for name in EVENT_SCHEMA[_NESTED_FIELD].dataType.names),
)


def schema_drift(records: DataFrame) -> DataFrame:
    """Return one row per payload field with its counts, JSON types and first and last seen times.

    This reveals new, renamed and retyped fields, which decoding silently discards.
    """
    json_type = payloads.json_type(F.col("token"))
    type_bit = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPE_BITS.items() for item in pair)
    )[json_type]
    type_mask = F.bit_or("type_bit")
    observed_types = [
        F.when(type_mask.bitwiseAND(bit) > 0, name)
        for name, bit in _JSON_TYPE_BITS.items()
    ]
    fields = _explode_fields(records).select(
        "field_path", "arrived_at", type_bit.alias("type_bit")
    )
    return fields.groupBy("field_path").agg(
        F.col("field_path").isin(*KNOWN_PATHS).alias("is_known"),
        F.count("*").alias("record_count"),
        F.count_if(F.isnull("type_bit")).alias("null_count"),
        F.concat_ws(",", *observed_types).alias("value_types"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def _explode_fields(records: DataFrame) -> DataFrame:
    """Explode each complete payload into one row per top-level or nested ``location`` field."""
    tokens = _parse_tokens(
        payloads.mark_strings(payloads.append_sentinel(F.col("value")))
    )
    parsed = records.withColumn(
        "sealed", prevent_filter_pushdown(F.map_entries(tokens))
    )
    last_entry = F.try_element_at("sealed", F.lit(-1))
    complete = parsed.where(
        last_entry["value"] == payloads.sentinel_value(F.col("value")).cast("string")
    )
    top_level = complete.select(
        "arrived_at", F.slice("sealed", 1, F.size("sealed") - 1).alias("outer")
    )

    location_entries = F.filter(
        "outer", lambda field: field.key == STRING_MARKER + _NESTED_FIELD
    )
    location_tokens = _parse_tokens(
        F.try_element_at(location_entries, F.lit(-1))["value"]
    )
    nested_entries = F.transform(F.map_entries(location_tokens), _prefix_nested_field)
    combined = top_level.select(
        "arrived_at",
        F.concat("outer", F.coalesce(nested_entries, F.array())).alias("all"),
    )

    fields = combined.select("arrived_at", F.inline(_deduplicate_fields(F.col("all"))))
    path = payloads.strip_string_marker(F.col("key")).alias("field_path")
    return fields.select("arrived_at", path, F.col("value").alias("token"))


def _parse_tokens(marked_json: Column) -> Column:
    return F.from_json(marked_json, "map<string,string>", payloads.STRICT_JSON_OPTIONS)


def _prefix_nested_field(field: Column) -> Column:
    path = F.concat(
        F.lit(f"{STRING_MARKER}{_NESTED_FIELD}."),
        payloads.strip_string_marker(field.key),
    )
    return F.struct(path.alias("key"), field.value.alias("value"))


def _deduplicate_fields(fields: Column) -> Column:
    keys = fields["key"]

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), field.key) == F.size(keys) - index

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicate_keys, F.filter(fields, is_last_occurrence)).otherwise(
        fields
    )
