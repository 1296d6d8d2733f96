"""Infer the column types of CSV files to detect drift from the declared schema."""

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.csv_text import matches_type_format, parse_value
from tillhouse.sources.csv_files import with_fields

# Candidate types, narrowest first, each mapped to the value types that it can represent.
_COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "date": ("date",),
    "string": ("int", "bigint", "double", "date", "string"),
}
_TYPE_BITS = {
    type_name: 1 << position for position, type_name in enumerate(_COMPATIBLE_TYPES)
}


def infer_types(
    lines: DataFrame, schema: StructType, file_column: str = "source_file"
) -> DataFrame:
    """Return one row per file and column, with the narrowest type that fits all of its values in ``lines``.

    Malformed lines are ignored. A column with no values is inferred as ``string``. ``drifted`` is true if the
    declared type cannot represent some value. Values are aggregated into one bitmask per file and column
    before the shuffle, so the shuffle stays small even for long files.
    """
    return (
        with_fields(lines, len(schema))
        .groupBy(file_column)
        .agg(array(*starmap(_infer_column_type, enumerate(schema))).alias("verdicts"))
        .select(file_column, inline("verdicts"))
    )


def _narrowest_type_bit(raw_value: Column) -> Column:
    """Return the bit flag of the narrowest type that can represent ``raw_value``, or null if it is null or empty."""
    # A failed cast throws internally, which is slow, so check the 32-bit range by comparison.
    as_bigint = raw_value.try_cast("bigint")
    integer_bit = when(
        as_bigint.between(-(2**31), 2**31 - 1), _TYPE_BITS["int"]
    ).when(as_bigint.isNotNull(), _TYPE_BITS["bigint"])
    numeric_bit = coalesce(
        when(~raw_value.contains("."), integer_bit), lit(_TYPE_BITS["double"])
    )
    return (
        when(F.ascii(raw_value) > ord("9"), _TYPE_BITS["string"])
        .when(matches_type_format(raw_value, "double"), numeric_bit)
        .when(parse_value(raw_value, "date").isNotNull(), _TYPE_BITS["date"])
        .when(raw_value != "", _TYPE_BITS["string"])
    )


def _infer_column_type(place: int, declared: StructField) -> Column:
    raw_value = get("fields", place)
    observed_type_mask = bit_or(_narrowest_type_bit(raw_value))

    def is_compatible(type_name: str) -> Column:
        return (
            observed_type_mask.bitwiseAND(
                ~sum(
                    _TYPE_BITS[value_type]
                    for value_type in _COMPATIBLE_TYPES[type_name]
                )
            )
            == 0
        )

    return struct(
        lit(declared.name).alias("column_name"),
        coalesce(
            *(when(is_compatible(name), name) for name in _COMPATIBLE_TYPES),
            lit("string")
        ).alias("inferred_type"),
        count_if(raw_value != "").alias("filled_values"),
        coalesce(~is_compatible(declared.dataType.simpleString()), lit(False)).alias(
            "drifted"
        ),
    )
