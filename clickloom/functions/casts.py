"""Cast raw values to their target field types, handling type drift between tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    MapType,
    NumericType,
    StructType,
    TimestampType,
)

from clickloom.functions.times import EPOCH

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_ENDS_WITH_OFFSET = r"r':[\d.]+ ?[+-][\d:]+\s*$'"


def safe_cast(value: str, source_type: DataType, target_type: str) -> str:
    """Cast the value to the target type, returning null instead of raising an error or truncating a fraction."""
    if source_type.simpleString() == target_type:
        return value
    if target_type == "timestamp_ntz":
        return _cast_to_utc_timestamp(value, source_type)
    if target_type in INTEGRAL_TYPES and isinstance(source_type, FractionalType):
        return f"if({value} % 1 = 0, try_cast({value} AS {target_type}), NULL)"
    if target_type.startswith("decimal") and isinstance(source_type, NumericType):
        return f"try_cast({value} AS {target_type})"
    string_expr = _cast_to_string(value, source_type)
    return (
        string_expr
        if target_type == "string"
        else f"try_cast({string_expr} AS {target_type})"
    )


def _cast_to_utc_timestamp(value: str, source_type: DataType) -> str:
    """Cast the value to a UTC `timestamp_ntz`.

    A plain cast would convert `timestamp_ltz` values to the session time zone and ignore UTC offsets in strings.
    """
    if isinstance(source_type, TimestampType):
        return f"({EPOCH} + unix_micros({value}) * INTERVAL 1 MICROSECOND)"
    string_expr = _cast_to_string(value, source_type)
    utc_expr = _cast_to_utc_timestamp(
        f"try_cast({string_expr} AS timestamp_ltz)", TimestampType()
    )
    return f"if({string_expr} RLIKE {_ENDS_WITH_OFFSET}, {utc_expr}, try_cast({string_expr} AS timestamp_ntz))"


def _cast_to_string(value: str, source_type: DataType) -> str:
    if isinstance(source_type, ArrayType | MapType | StructType):
        return f"to_json({value})"
    if isinstance(source_type, DoubleType | FloatType):
        # Avoid scientific notation for IDs that a loader stored as doubles: 5000002445, not 5.000002445E9.
        return f"coalesce(CAST({safe_cast(value, source_type, 'bigint')} AS string), CAST({value} AS string))"
    return f"CAST({value} AS string)"
