"""Ingest JSON Lines exports: one directory per relation, with schema drift in key names, case and types."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.expressions import (
    is_one_of,
    literal,
    to_aliased_columns,
    quoted,
)
from clickloom.functions.text import is_non_empty
from clickloom.operators.conform import RawColumns, conform, objects_as_json
from clickloom.settings import Settings
from clickloom.sinks.scratch import staged
from clickloom.sinks.tables import SavedTable

# A UTC timestamp such as 2024-12-01T08:30:00Z, with up to six fractional digits.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z\z"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
# Spark's parser rounds numbers to doubles and returns every value as an untyped string. To preserve precision and
# types, tokens are marked before parsing: the string "x" becomes ":x" and the number 1.50 becomes "1.50:".
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"(?<![\w.+-])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
_UNMARKED_TOKEN = literal(f'"({_STRING_BODY})"|({_NUMBER})')
_MARKED_TOKEN = literal(f'("):({_STRING_BODY}")|"([^":]++):"')
_KEY_NAME = "lower(substring(member.key, 2))"
_JSON_TYPE = """CASE coalesce(left(member.value, 1), 'n') WHEN ':' THEN 'string' WHEN '[' THEN 'array'
    WHEN '{' THEN 'object' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""


def read_export_folders(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read each line as `line_text`, deriving `source_relation` from its parent directory.

    Directories are named `source.table`, or `source_relation=source.table` for Hive-style partitions.
    """

    def url_decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    lines_df = spark.read.text(export_dir, recursiveFileLookup=True).selectExpr(
        "value AS line_text",
        f"""{url_decode("split_part(_metadata.file_path, '/', -2)")} AS folder""",
    )
    partition_value = url_decode("regexp_substr(folder, '(?<=^source_relation=).*')")
    return lines_df.selectExpr(
        f"lower(coalesce({partition_value}, folder)) AS source_relation", "line_text"
    )


def ingest_lines(
    lines_df: DataFrame,
    accepted: SavedTable,
    quarantine: SavedTable,
    settings: Settings,
) -> None:
    """Overwrite `accepted` with valid lines in the base schema, and `quarantine` with the rest and their status."""
    with staged(parse_lines(lines_df, settings)) as parsed_df:
        valid_df = parsed_df.filter("status = 'ok'").drop(
            "source_relation", "status", "line_text"
        )
        accepted.replace(objects_as_json(conform([valid_df], settings), settings))
        quarantine.replace(
            parsed_df.filter("status != 'ok'").select(
                "source_relation", "status", "line_text"
            )
        )


def parse_lines(lines_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse each line once into the mapped raw columns and add a `status`; rejected lines keep their text.

    The status is the first match among 'not_json', 'no_id', 'bad_time' and 'ok'. Keys are case-insensitive,
    and invalid timestamps are treated as null.
    """
    timestamp_keys = {
        alias.lower()
        for field in settings.fields
        if field.data_type == "timestamp_ntz"
        for alias in field.aliases
    }

    def build_column_expr(key: str) -> str:
        value_expr = f"mapped.{quoted(key)}"
        timestamp_expr = f"try_cast(regexp_extract({value_expr}, {literal(TIMESTAMP_PATTERN)}, 0) AS timestamp_ntz)"
        return f"{timestamp_expr if key in timestamp_keys else value_expr} AS {quoted(key)}"

    keys = sorted(settings.mapped_columns)
    schema = ", ".join(f"{quoted(key)} string" for key in keys)
    member_filter = f"member.value IS NOT NULL AND {is_one_of(_KEY_NAME, keys)}"
    first_value_per_key = "transform(array_distinct(keys), key -> members[int(array_position(keys, key)) - 1].value)"
    unmarked_values = (
        f"transform({first_value_per_key}, value -> {_unmark_value('value')})"
    )
    normalized_json = (
        f"to_json(map_from_arrays(array_distinct(keys), {unmarked_values}))"
    )
    raw_df = (
        _with_parsed_object(lines_df)
        .selectExpr(
            "*", f"filter(map_entries(object), member -> {member_filter}) AS members"
        )
        .selectExpr("*", f"transform(members, member -> {_KEY_NAME}) AS keys")
        .selectExpr("*", f"from_json({normalized_json}, {literal(schema)}) AS mapped")
        .selectExpr(
            "source_relation",
            "line_text",
            "object IS NOT NULL AS is_object",
            "substring_index(source_relation, '.', 1) AS table_schema",
            "substring(source_relation, instr(source_relation, '.') + 1) AS table_name",
            "xxhash64(line_text) AS load_id",
            *map(build_column_expr, keys),
        )
    )
    raw_columns = RawColumns(raw_df)
    status_expr = f"""CASE WHEN NOT is_object THEN 'not_json'
        WHEN NOT {is_non_empty(raw_columns.field(settings.field("event_id")))} THEN 'no_id'
        WHEN {raw_columns.field(settings.field("collector_tstamp"))} IS NULL THEN 'bad_time'
        ELSE 'ok' END"""
    return raw_df.selectExpr(
        "* EXCEPT (is_object)", f"{status_expr} AS status"
    ).selectExpr(
        "* EXCEPT (line_text)", "if(status = 'ok', NULL, line_text) AS line_text"
    )


def discover_schema(lines_df: DataFrame) -> DataFrame:
    """Count JSON object lines by relation, top-level key and JSON type, and flag keys with type drift."""
    typed_key = f"named_struct('key_name', {_KEY_NAME}, 'json_type', {_JSON_TYPE})"
    line_schema = (
        f"array_distinct(transform(map_entries(object), member -> {typed_key}))"
    )
    # Emit one null-key sentinel per object line to count each relation's lines in the same pass.
    line_sentinel = "named_struct('key_name', CAST(NULL AS string), 'json_type', CAST(NULL AS string))"
    counts_df = (
        _with_parsed_object(lines_df)
        .selectExpr(
            "source_relation", f"inline(concat({line_schema}, array({line_sentinel})))"
        )
        .groupBy("source_relation", "key_name", "json_type")
        .agg(*to_aliased_columns(line_count="count(*)"))
    )
    return counts_df.selectExpr(
        "*",
        "max(if(key_name IS NULL, line_count, 0)) OVER (PARTITION BY source_relation) AS relation_lines",
        "count_if(json_type != 'null') OVER (PARTITION BY source_relation, key_name) > 1 AS drifts",
    ).filter("key_name IS NOT NULL")


def _unmark_value(value: str) -> str:
    """Build SQL that strips type markers: strings are restored, and other values become JSON at original precision."""
    nested_json = f"regexp_replace({value}, {_MARKED_TOKEN}, {literal('$1$2$3')})"
    return f"""CASE WHEN startswith({value}, ':') THEN substring({value}, 2)
        WHEN left({value}, 1) IN ('[', '{{') THEN {nested_json} ELSE replace({value}, ':') END"""


def _with_parsed_object(lines_df: DataFrame) -> DataFrame:
    """Add `object`, a map of the line's marked top-level members; null unless the line is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped in an array
    with a sentinel (`seal`) appended, and is valid only if the sentinel is the second and last element.
    """
    marked_json = (
        f"""regexp_replace(line_text, {_UNMARKED_TOKEN}, {literal('"$2:$1"')})"""
    )
    wrapped_json = f"""concat('[', {marked_json}, ',{{"', seal, '":0}}]')"""
    return (
        lines_df.selectExpr("*", "CAST(xxhash64(line_text) AS string) AS seal")
        .selectExpr(
            "*",
            f"from_json({wrapped_json}, 'array<map<string, string>>', {_STRICT_JSON}) AS pair",
        )
        .selectExpr(
            "* EXCEPT (seal, pair)",
            "if(size(pair) = 2 AND map_contains_key(get(pair, 1), seal), get(pair, 0), NULL) AS object",
        )
    )
