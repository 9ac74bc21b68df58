"""Export final events as self-describing JSON documents."""

import json
from itertools import groupby

from pyspark.sql import DataFrame

from clickloom.functions.envelopes import has_context, json_object
from clickloom.functions.expressions import literal, quoted
from clickloom.settings import Settings
from clickloom.sinks.folders import Folder, ManagedFolder


def to_documents(final_df: DataFrame, settings: Settings) -> DataFrame:
    """Serialize each event as one line of compact JSON with sorted keys, omitting null columns and empty contexts.

    Contexts are already JSON strings, so they are concatenated between the groups of non-context columns. This nests
    them verbatim and avoids parsing them.
    """
    context_columns = {context.column for context in settings.contexts}
    fragments = []
    for is_context, columns in groupby(
        sorted(final_df.columns), key=context_columns.__contains__
    ):
        fragments += (
            map(_context_member, columns)
            if is_context
            else [_plain_members(list(columns))]
        )
    fragments_df = final_df.selectExpr(
        *(f"{fragment} AS part_{index}" for index, fragment in enumerate(fragments))
    )
    non_empty_fragments = ", ".join(
        f"if(part_{index} = '', NULL, part_{index})" for index in range(len(fragments))
    )
    return fragments_df.selectExpr(
        f"concat('{{', concat_ws(',', {non_empty_fragments}), '}}') AS document"
    )


def publish_lines(
    lines_df: DataFrame, parent_dir: str, name: str, compression: str = "gzip"
) -> DataFrame:
    """Replace the directory `name` with text files containing the given lines, and read them back.

    Files are written to a sibling staging directory and swapped in once complete. The previous output is kept under a
    name prefixed with `_<name>-`. Every document repeats the JSON keys, so the files are compressed unless
    `compression` is "none".
    """
    spark = lines_df.sparkSession
    parent_folder = Folder(spark, parent_dir)
    staging_folder = ManagedFolder(spark, parent_dir, f"_{name}-")
    lines_df.write.text(staging_folder.path, compression=compression)
    if parent_folder.has(name):
        parent_folder.rename(name, f"{staging_folder.name}-replaced")
    parent_folder.rename(staging_folder.name, name)
    return spark.read.text(f"{parent_dir}/{name}").toDF(*lines_df.columns)


def _context_member(name: str) -> str:
    return f"if({has_context(quoted(name))}, concat({literal(json.dumps(name) + ':')}, {quoted(name)}), '')"


def _plain_members(columns: list[str]) -> str:
    """Build SQL that serializes the columns as JSON without the enclosing braces, or to '' if all are null."""
    # Compact JSON never contains a raw newline, so it is a safe sentinel for locating the closing brace.
    json_with_sentinel = (
        f"concat({json_object({name: quoted(name) for name in columns})}, '\\n')"
    )
    return f"substring(replace({json_with_sentinel}, '}}\\n'), 2)"
