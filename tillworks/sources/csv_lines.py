"""Strict parsing of CSV lines against an explicit schema.

Spark's CSV reader silently repairs malformed quoting and does not report why a line was rejected.
This module validates each line independently and keeps the raw text of invalid lines along with a
rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from tillworks.functions.text import blank_to_null

# An RFC 4180 field: either quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'


def parse_csv_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each ``line`` into a typed ``record`` struct, with a ``reason`` for rejected lines.

    Header lines are dropped. A line is valid if its quoting is well-formed, it has one field per
    column, its first field is not empty, and every field casts to its declared type. Empty fields
    become null, and strings are preserved exactly, including whitespace and leading zeros.
    """
    struct_type = StructType.fromDDL(schema)
    line = F.col("line")
    string_schema = ", ".join(f"{name} string" for name in struct_type.names)
    has_all_fields = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(struct_type) - 1}}}\z"
    )
    parsed = lines.filter(~line.eqNullSafe(",".join(struct_type.names))).withColumn(
        "_fields",
        F.when(
            has_all_fields,
            F.from_csv(_quote_unsafe_line(line), string_schema, {"escape": '"'}),
        ),
    )

    raw_values = {
        name: blank_to_null(F.col("_fields")[name]) for name in struct_type.names
    }
    typed_values = {
        field.name: _try_cast_field(raw_values[field.name], field.dataType)
        for field in struct_type
    }
    key_col = struct_type.names[0]
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    format_error = F.when(has_valid_quoting, "wrong number of fields").otherwise(
        "unsound quoting"
    )
    reason = (
        F.when(blank_to_null(line).isNull(), "empty line")
        .when(F.col("_fields").isNull(), format_error)
        .when(raw_values[key_col].isNull(), f"missing {key_col}")
    )
    for name in (field.name for field in struct_type if field.dataType != StringType()):
        reason = reason.when(
            raw_values[name].isNotNull() & typed_values[name].isNull(),
            f"invalid {name}",
        )
    record = F.struct(*(value.alias(name) for name, value in typed_values.items()))
    return parsed.select(*lines.columns, record.alias("record"), reason.alias("reason"))


def _quote_unsafe_line(line: Column) -> Column:
    """Quote all fields if the line contains a character Spark treats as a BOM or EOF marker."""
    quoted = F.regexp_replace(
        F.concat(line, F.lit(",")), f"{_FIELD_PATTERN},", '"$1$2",'
    )
    return F.when(line.contains("\ufeff") | line.contains("\uffff"), quoted).otherwise(
        line
    )


def _try_cast_field(raw_value: Column, data_type: DataType) -> Column:
    if data_type == BooleanType():
        # Accept only true/false. A plain cast also accepts "yes", "1" and whitespace-padded values.
        raw_value = F.when(raw_value.rlike(r"(?i)\A(?:true|false)\z"), raw_value)
    return raw_value.try_cast(data_type)
