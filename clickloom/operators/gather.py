"""Repartition base rows by day, so that one shuffle serves both deduplication and the date-partitioned write.

Each task gets a range of days, or a subset of a large day's keys, so same-day duplicates are colocated. Duplicates that
span several days are detected from a narrow projection. On each of those days, every relation's first row for the
event is ranked, if necessary as a *placeholder*: a row with only the ranking columns. Every day therefore picks the
same top-ranked row, for any rules and any selection of relations, and only the day with the real row keeps it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from clickloom.functions.expressions import to_aliased_columns, quoted
from clickloom.operators.lookups import create_local_df, broadcast_if_small
from clickloom.session import splits_of_at_most
from clickloom.sinks.buckets import COMPRESSION
from clickloom.sinks.scratch import Scratch

COPY_KEY = "copy_key"
COPY_DAY = "copy_day"
COPY_TASK = "copy_task"
NOTE = "copy_note"
EVENT_DAY = "to_date(derived_tstamp)"
# The day comes first, so that the window's output is already sorted for the date-partitioned write.
DUPLICATE_WINDOW = f"PARTITION BY {COPY_DAY}, {COPY_TASK}, {COPY_KEY}"
ROWS_PER_TASK = 400_000
# Each task sorts all its rows. If they don't fit in memory, they spill and are written to disk a second time.
BYTES_PER_TASK = 64 * 2**20
# A map task writing to hundreds of shuffle partitions also buffers its rows, at about ten times their Parquet size.
SPLIT_BYTES = 16 * 2**20
# Matches Spark's file open cost, so each split holds one key projection file: the rows of one raw split.
PROJECTION_SPLIT_BYTES = 4 * 2**20
# Approximate per-row overhead of the key, routing columns and sort entry.
_RANKING_BYTES = 200
# Hot key threshold: keys with more duplicates than this are pruned before the shuffle.
CROWD = 10_000


@dataclass(frozen=True)
class KeyProjection:
    """The columns needed to rank and partition base rows, along with the row count."""

    rows: DataFrame
    count: int


@contextmanager
def outlined(base: DataFrame) -> Iterator[KeyProjection]:
    """Yield a materialized key projection of the base rows, so that they are rescanned only for the write.

    The projection has many rows per megabyte, so the session uses small input splits until the context exits.
    """
    spark = base.sparkSession
    projection = _select_ranking_columns(base)
    observation = Observation()
    with Scratch(spark) as scratch, splits_of_at_most(spark, SPLIT_BYTES):
        path = scratch.new_path()
        projection.observe(
            observation, *to_aliased_columns(rows="count(*)")
        ).write.parquet(path, compression=COMPRESSION)
        yield KeyProjection(
            spark.read.schema(projection.schema).parquet(path), observation.get["rows"]
        )


def is_colocated(rows: DataFrame) -> bool:
    """Return whether the rows went through `colocate_duplicates` and so may include placeholders."""
    return COPY_TASK in rows.columns


@contextmanager
def gather_copies(
    base: DataFrame,
    key: str,
    notes: DataFrame | None = None,
    outline: KeyProjection | None = None,
) -> Iterator[DataFrame]:
    """Yield the output of `colocate_duplicates`, repartitioned by `COPY_TASK`.

    `notes` attach a `NOTE` to the top-ranked row of a `COPY_KEY`, and their `COPY_DAY` must be that row's day. They
    share the same shuffle, where a join would need another. The session uses small splits until the context exits.

    Inputs of up to half of `ROWS_PER_TASK` are not repartitioned, since building placeholders costs more than it saves.
    Passing a key projection as `outline` avoids scanning the base rows up front.
    """
    if (outline.count if outline else base.count()) <= ROWS_PER_TASK // 2:
        if notes is not None:
            base = base.join(notes, F.expr(f"{key} = {COPY_KEY}"), "left").drop(
                COPY_KEY, COPY_DAY
            )
        yield base
        return
    with Scratch(base.sparkSession) as scratch, splits_of_at_most(
        base.sparkSession, SPLIT_BYTES
    ):
        rows, num_tasks = colocate_duplicates(
            base, key, estimate_bytes_per_day(base, outline), scratch, notes, outline
        )
        yield rows.repartitionById(num_tasks, COPY_TASK)


def estimate_bytes_per_day(
    base: DataFrame, outline: KeyProjection | None = None
) -> dict[date | None, int]:
    """Estimate the bytes needed to sort each day's base rows. The result is in date order."""
    rows = outline.rows if outline else _select_ranking_columns(base)
    day_sizes = rows.groupBy(F.expr(EVENT_DAY)).sum("row_bytes").collect()
    return dict(sorted(day_sizes, key=lambda row: str(row[0])))


def colocate_duplicates(
    base: DataFrame,
    key: str,
    day_sizes: dict[date | None, int],
    scratch: Scratch,
    notes: DataFrame | None = None,
    outline: KeyProjection | None = None,
) -> tuple[DataFrame, int]:
    """Return the base rows (flagged by `is_copy`) and placeholders, each with a `COPY_TASK`, and the task count.

    `key` is a non-null string expression for the deduplication key. Once the rows are partitioned by task,
    window functions over `DUPLICATE_WINDOW` need no shuffle.
    """
    spark = base.sparkSession
    select_exprs = (
        "*",
        f"{key} AS {COPY_KEY}",
        f"{EVENT_DAY} AS {COPY_DAY}",
        "true AS is_copy",
    )
    copies = base.selectExpr(*select_exprs)
    first_copies = _first_copy_per_relation(
        outline.rows.selectExpr(*select_exprs) if outline else copies, scratch
    )
    rows = _prune_hot_keys(copies, first_copies).unionByName(
        _build_placeholders(first_copies), allowMissingColumns=True
    )
    if notes is not None:
        rows = rows.unionByName(notes, allowMissingColumns=True)

    *day_offsets, total_bytes = accumulate(day_sizes.values(), initial=0)
    num_tasks = max(
        -(-total_bytes // BYTES_PER_TASK),
        min(len(day_sizes), spark.sparkContext.defaultParallelism),
        1,
    )
    days = create_local_df(
        spark,
        [*zip(day_sizes, day_sizes.values(), day_offsets)],
        "counted_day date, day_size long, day_start long",
    )
    task_expr = f"int((day_start + pmod(xxhash64({COPY_KEY}), day_size)) DIV {total_bytes // num_tasks + 1})"
    assigned = rows.join(
        F.broadcast(days), F.expr(f"{COPY_DAY} <=> counted_day")
    ).withColumn(COPY_TASK, F.expr(task_expr))
    return assigned.drop(*days.columns), num_tasks


def _select_ranking_columns(base: DataFrame) -> DataFrame:
    """Select the columns that identify and rank each base row, plus its estimated sort size as `row_bytes`.

    The size has a lower bound, so that `ROWS_PER_TASK` rows fill a task however narrow they are.
    """
    column_sizes = (
        _byte_size_expr(quoted(column.name), column.dataType) for column in base.schema
    )
    row_size = f"greatest({_balanced_sum_expr([str(_RANKING_BYTES), *column_sizes])}, {BYTES_PER_TASK // ROWS_PER_TASK})"
    return base.selectExpr(
        "event_id",
        "source_relation",
        "load_id",
        "derived_tstamp",
        f"{row_size} AS row_bytes",
    )


def _byte_size_expr(value: str, kind: DataType) -> str:
    """Return SQL that estimates a value's in-memory size: eight bytes plus any variable-length content."""
    if isinstance(kind, StructType):
        return _balanced_sum_expr(
            [
                "8",
                *(
                    _byte_size_expr(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType | MapType | VariantType):
        return _byte_size_expr(f"string({value})", StringType())
    return (
        f"(8 + coalesce(octet_length({value}), 0))"
        if isinstance(kind, StringType | BinaryType)
        else "8"
    )


def _balanced_sum_expr(terms: list[str]) -> str:
    """Sum the terms as a balanced tree, which keeps the expression shallow for tables with hundreds of columns."""
    middle = len(terms) // 2
    return (
        f"({_balanced_sum_expr(terms[:middle])} + {_balanced_sum_expr(terms[middle:])})"
        if middle
        else terms[0]
    )


def _first_copy_per_relation(copies: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute `first_copy`, `days` and `copies` per relation for hot keys and keys that span several days.

    Candidate keys are detected by hash. A collision only selects extra keys, which is harmless.
    """
    keys = [COPY_KEY, "event_id", "source_relation"]
    hashed = copies.selectExpr(
        *keys, COPY_DAY, "load_id", f"xxhash64({COPY_KEY}) AS key_hash"
    )
    day = f"coalesce(unix_date({COPY_DAY}), {2**31 - 1})"
    hashes = hashed.groupBy("key_hash").agg(
        *to_aliased_columns(is_unusual=f"min({day}) < max({day}) OR count(*) > {CROWD}")
    )
    aggregations = to_aliased_columns(
        first_copy=f"min(struct(load_id, {COPY_DAY} AS day))",
        days=f"collect_set(struct({COPY_DAY}))",
        copies="count(*)",
    )
    candidate_hashes = scratch.save(hashes.filter("is_unusual").select("key_hash"))
    return scratch.save(
        hashed.join(candidate_hashes, "key_hash", "left_semi")
        .groupBy(*keys)
        .agg(*aggregations)
    )


def _prune_hot_keys(copies: DataFrame, first_copies: DataFrame) -> DataFrame:
    """Keep only the first copy per relation for hot keys, such as sentinel ids. Other keys are unchanged."""
    with_key_counts = first_copies.selectExpr(
        "*", f"sum(copies) OVER (PARTITION BY {COPY_KEY}) AS crowd"
    )
    join_keys = [COPY_KEY, "source_relation"]
    hot_keys = broadcast_if_small(
        with_key_counts.filter(f"crowd > {CROWD}").select(*join_keys, "first_copy")
    )
    keep_condition = f"first_copy IS NULL OR first_copy.load_id <=> load_id AND first_copy.day <=> {COPY_DAY}"
    return (
        copies.join(hot_keys, join_keys, "left")
        .filter(keep_condition)
        .drop("first_copy")
    )


def _build_placeholders(first_copies: DataFrame) -> DataFrame:
    days = first_copies.selectExpr(COPY_KEY, "inline(days)").distinct()
    other_days = first_copies.join(days, COPY_KEY).filter(
        f"NOT first_copy.day <=> {COPY_DAY}"
    )
    ranking_columns = [
        "source_relation",
        "first_copy.load_id",
        "CAST(first_copy.day AS timestamp_ntz) AS derived_tstamp",
    ]
    return other_days.selectExpr(
        COPY_KEY, COPY_DAY, "event_id", *ranking_columns, "false AS is_copy"
    )
