"""String expressions for names, IDs and URL query strings."""

import re

from clickloom.functions.expressions import literal

# A row's source name: the part of `source_relation` before the first dot.
SOURCE = "substring_index(source_relation, '.', 1)"


def is_non_empty(value: str) -> str:
    """Check whether the string is neither null nor empty."""
    return f"({value} IS NOT NULL AND {value} != '')"


def matches_wildcards(value: str, pattern: str) -> str:
    """Apply LIKE with no escape character: `%` matches any string, `_` any character, and backslashes are literal."""
    return rf"({value} LIKE replace({pattern}, r'\', r'\\'))"


def extract_query_parameter(query_string: str, key: str) -> str:
    """Extract and URL-decode the first value for `key`, or null if it is empty or has invalid percent-encoding."""
    pattern = rf"(?:^\??|&){re.escape(key)}(?:=([^&]*))?(?:&|\z)"
    encoded = f"regexp_extract({query_string}, {literal(pattern)}, 1)"
    invalid_pattern = literal(r"^\z|%(?![0-9A-Fa-f]{2})")
    return f"if({encoded} RLIKE {invalid_pattern}, NULL, try_url_decode({encoded}))"
