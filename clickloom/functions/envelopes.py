"""Serialize and parse context columns: JSON strings of the form `[]` or `[{"data":...,"schema":"..."}]`."""

import json
from collections.abc import Mapping

from clickloom.functions.expressions import literal

EMPTY_CONTEXT = "'[]'"
_ENVELOPE_PREFIX = '[{"data":'
_DATA_PATTERN = r'(?s)^\[\{"data":(.*),"schema":"[^"]*"\}\]\z'
_JSON_OPTIONS = "map('ignoreNullFields', 'true', 'timestampNTZFormat', {})".format(
    literal("yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
)


def json_object(fields: Mapping[str, str]) -> str:
    """Serialize non-null fields to compact JSON with sorted keys. Timestamps include microseconds and a Z suffix."""
    struct_args = ", ".join(
        f"{literal(name)}, {fields[name]}" for name in sorted(fields)
    )
    return f"to_json(named_struct({struct_args}), {_JSON_OPTIONS})"


def wrap_in_envelope(data_json: str, schema_uri: str) -> str:
    """Wrap a JSON string in a context envelope without parsing it. Null input produces `[]`."""
    suffix = ',"schema":' + json.dumps(schema_uri, ensure_ascii=False) + "}]"
    return f"coalesce(concat({literal(_ENVELOPE_PREFIX)}, {data_json}, {literal(suffix)}), {EMPTY_CONTEXT})"


def has_context(column: str) -> str:
    """Check whether the context column contains an envelope."""
    return f"({column} != {EMPTY_CONTEXT})"


def extract_schema_uri(column: str) -> str:
    """Extract the envelope's schema URI, or null if there is no envelope."""
    return f"if({has_context(column)}, get_json_object({column}, '$[0].schema'), NULL)"


def extract_data_json(column: str) -> str:
    """Extract the envelope's data as the original, unmodified JSON string."""
    return f"regexp_extract({column}, {literal(_DATA_PATTERN)}, 1)"


def parse_data_variant(column: str) -> str:
    """Parse the envelope's data as a variant, or return null if the envelope is missing or is invalid JSON."""
    return f"if({has_context(column)}, try_variant_get(try_parse_json({column}), '$[0].data'), NULL)"


def extract_data_elements(column: str) -> str:
    """Extract the envelope's data as an array of variants, or null if it is not an array."""
    return f"try_cast({parse_data_variant(column)} AS array<variant>)"


def extract_first_element(column: str) -> str:
    """Extract the first element of the envelope's data, or null if the data is empty or not an array."""
    return f"try_variant_get({parse_data_variant(column)}, '$[0]')"


def member_text(value: str, name: str) -> str:
    """Return a variant field as an unquoted string, or null if it is missing or null."""
    return f"try_variant_get({value}, '$.{name}', 'string')"


def get_field_type(value: str, name: str) -> str:
    """Return a variant field's type as reported by `schema_of_variant`, or null if the field is missing."""
    return f"schema_of_variant(try_variant_get({value}, '$.{name}'))"


def get_string_field(value: str, name: str) -> str:
    """Return a variant field if it is a JSON string, otherwise null."""
    return f"if({get_field_type(value, name)} = 'STRING', {member_text(value, name)}, NULL)"


def int_member(value: str, name: str) -> str:
    """Return a variant field as a 32-bit int if it is a whole number or digit string in range, otherwise null."""
    string_expr = member_text(value, name)
    double_expr = f"try_cast({string_expr} AS double)"
    is_integer = rf"if({get_field_type(value, name)} = 'STRING', {string_expr} RLIKE r'^[0-9]+\z', {double_expr} % 1 = 0)"
    return f"if({is_integer}, try_cast({double_expr} AS int), NULL)"
