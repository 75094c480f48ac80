"""Strict parsing of JSON Lines against an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tillworks.functions.columns import coalesce_false
from tillworks.functions.text import blank_to_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each ``line`` into a typed ``record``, adding a ``reason`` for rejected lines.

    A line is accepted if it is a single complete JSON object whose key (the first schema column)
    is a non-empty string. Timestamps must be present, valid and formatted like
    ``2025-06-09T17:00:43``. Numbers must match their declared type, or be null or absent. Unknown
    fields are ignored.
    """
    record_schema = StructType.fromDDL(schema)
    key_column = record_schema.names[0]
    timestamp_columns = [
        field.name for field in record_schema if field.dataType == TimestampNTZType()
    ]
    # Parse the key as a variant to preserve its JSON type; a string column would accept any value.
    parse_types = {field.name: field.dataType.simpleString() for field in record_schema}
    parse_types |= {
        key_column: "variant",
        **dict.fromkeys(timestamp_columns, "string"),
        "_misfit": "string",
    }
    parse_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in parse_types.items()
    )
    parsed_df = lines.withColumn(
        "_fields", F.from_json("line", parse_schema, _STRICT_JSON_OPTIONS)
    )

    fields = F.col("_fields")
    values = {name: fields[name] for name in record_schema.names}
    values[key_column] = _extract_json_string(fields[key_column])
    for name in timestamp_columns:
        values[name] = F.when(
            fields[name].rlike(_TIMESTAMP_PATTERN),
            fields[name].try_cast("timestamp_ntz"),
        )

    line = F.col("line")
    is_corrupt = fields["_misfit"].isNotNull()
    # Fast path: a line that parsed cleanly and ends at its only closing brace has no trailing data.
    is_flat_object = ~is_corrupt & line.rlike(r"\A\{[^}]*+\}\z")
    is_well_formed = ~is_corrupt | F.try_parse_json(line).isNotNull()
    reason = (
        F.when(blank_to_null(line).isNull(), "empty line")
        .when(
            ~is_flat_object & ~(is_well_formed & _is_single_json_object(line)),
            "not a complete JSON object",
        )
        .when(is_corrupt, "value of the wrong type")
    )
    for name in (key_column, *timestamp_columns):
        reason = reason.when(values[name].isNull(), f"missing or invalid {name}")
    record = F.struct(*(value.alias(name) for name, value in values.items()))
    return parsed_df.select(
        *lines.columns, record.alias("record"), reason.alias("reason")
    )


def _extract_json_string(variant: Column) -> Column:
    return F.when(
        F.schema_of_variant(variant) == "STRING", blank_to_null(variant.cast("string"))
    )


def _is_single_json_object(line: Column) -> Column:
    """Check that the line is a single JSON object with no trailing data.

    Spark's JSON functions stop after the first value, so the line is wrapped in an array to force
    them to keep parsing. The second length check catches lines that close the array themselves,
    in which case the appended element is not counted.
    """

    def get_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), line, F.lit(suffix)))

    return coalesce_false(
        line.rlike(r"\A\s*\{")
        & (get_array_length("]") == 1)
        & (get_array_length(",0]") == 2)
    )
