"""Strict JSON parsing without partial matches or type coercion: "true" is not a boolean and 1.0 is not an integer."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    from_json,
    json_object_keys,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse the text with `schema`, returning null unless the entire text is a single matching JSON value.

    `from_json` stops after the first value and ignores trailing content. The text is therefore wrapped in an
    envelope whose last field, a checksum of the text, must be reached without a parse error. Text that could
    close the envelope's array and inject its own fields gets an additional check.

    Returns a generator expression that yields exactly one row; name it with `withColumn` or `alias`. Spark
    would inline a plain expression into every downstream filter on that column and reparse the text each time.
    """
    checksum = xxhash64(text)
    envelope = concat(
        lit('{"values": ['), text, lit('], "seal": '), checksum.cast("string"), lit("}")
    )
    parsed = from_json(
        envelope,
        f"values array<{schema}>, seal bigint, fault string",
        _STRICT_JSON_OPTIONS,
    )
    no_injected_fields = ~text.rlike(r'\]\s*,\s*"') | (
        size(json_object_keys(envelope)) == 2
    )

    def extract_value(record: Column) -> Column:
        is_valid = (
            record["fault"].isNull()
            & (size(record["values"]) == 1)
            & (record["seal"] == checksum)
        )
        return when(is_valid & no_injected_fields, record["values"][0])

    return explode_outer(transform(array(parsed), extract_value))


def get_typed_value(
    value: Column, sql_type: Literal["string", "boolean", "bigint"]
) -> Column:
    """Return the variant's value if its type is exactly `sql_type`, otherwise null."""
    return when(schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type))
