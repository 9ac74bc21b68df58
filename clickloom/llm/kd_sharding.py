"""Size-balanced sharding that co-locates similar documents, using a k-d tree over their metadata.

The tree is built level by level with Spark's built-in functions only, and its leaves are the shards. Each node is split
on its widest dimension at the exact weighted median, found by iterative histogram refinement. Rows are therefore never
sorted or shuffled to find a split, and only one row per node is collected to the driver.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clickloom.functions.expressions import to_aliased_columns
from clickloom.llm.columns import doc_id, doc_key, text_or_empty
from clickloom.llm.copies import join_to_duplicates, number_duplicates
from clickloom.llm.prefix_sums import (
    hash_bucket,
    exclusive_prefix_sum,
    with_exclusive_prefix_sum,
)
from clickloom.sinks.scratch import Scratch, materialize

ROW_BYTES = 16
# A split key is a coordinate followed by tie-breaking hash bits, so that rows sharing a value can still be split.
COORDINATE_BITS, TIE_BITS = 20, 42
HISTOGRAM_BINS = 4096


class _MedianSearch(NamedTuple):
    """Search state for a node: the key range containing its median, and the bytes of that range to assign left."""

    dimension: int
    low: int
    high: int
    bin_width: int
    wanted: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    target_bytes: int | None = None,
    shards: int | None = None,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign each document to a shard, given either a shard size (`target_bytes`) or a shard count (`shards`).

    Numeric dimensions are min-max scaled; other types are hashed, so equal values stay close. Each node is split in
    proportion to its children's shard counts. Duplicate texts share a shard unless their total size exceeds one, so a
    shard deviates from its target size by at most about the largest document or duplicate group.

    Returns one row per input row: `doc_id`, `size` (text bytes plus `ROW_BYTES`), `shard`, `slot` (consecutive from 0,
    in a deterministic random order), `copy` (0-based index among duplicate rows), and the passthrough expressions in
    `carry`. The text is shuffled only if it is included in `carry`.

    Null text is treated as empty, and null or non-finite metadata sorts first. Ties are broken by a hash of the text.
    Duplicate rows count as duplicate texts and get their own slots, as do rows with a null id. Some shards stay empty
    if there are too few documents. Other columns are ignored, and empty input gives an empty result.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and either positive target bytes or a positive number of shards"
        )
    carry_aliases = {name: f"carried_{i}" for i, name in enumerate(carry or {})}
    rows = docs.select(
        doc_id(),
        (F.octet_length(text_or_empty()).cast("long") + ROW_BYTES).alias("size"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        _encode_dimensions(docs, dimensions).alias("values"),
        *(carry[name].alias(alias) for name, alias in carry_aliases.items()),
    )
    with Scratch(docs.sparkSession) as scratch:
        rows = number_duplicates(rows, scratch)
        total_bytes, *ranges = rows.agg(
            F.sum("size"), *_min_max_aggregates("values", len(dimensions))
        ).first()
        shards = shards or max(1, math.ceil((total_bytes or 0) / target_bytes))
        points = scratch.save(
            _with_split_keys(rows, ranges, (total_bytes or 0) / shards, scratch)
        )
        sort_hash = F.xxhash64("doc_id", "text_hash", "copy")
        sharded = scratch.save(
            _with_shards(points, len(dimensions), shards).drop("keys")
        )
        assignments = with_exclusive_prefix_sum(
            sharded,
            "slot",
            F.lit(1),
            ["shard"],
            hash_bucket(sort_hash),
            [sort_hash, "doc_id"],
        )
        carry_columns = [
            F.col(alias).alias(name) for name, alias in carry_aliases.items()
        ]
        return materialize(
            assignments.select(
                "doc_id", "size", "shard", "slot", "copy", *carry_columns
            )
        )


def write_shards(
    docs: DataFrame, folder: str, dimensions: Sequence[str | Column], target_bytes: int
) -> None:
    """Write the documents with all columns to a new Parquet directory, partitioned by `shard` and sorted by `slot`.

    Shards are assigned without shuffling the text, which is then joined back on the id and a hash of the whole row.
    """
    document = F.struct("*").dropFields("shard", "slot")
    row_key = doc_key(F.to_json(document))
    assignments = assign_shards(
        docs, dimensions, target_bytes, carry={"row_key": row_key}
    )
    keyed = docs.select(row_key.alias("row_key"), document.alias("document"))
    rows = join_to_duplicates(keyed, assignments, "row_key").select(
        "document.*", "shard", "slot"
    )
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def _encode_dimensions(docs: DataFrame, dimensions: Sequence[str | Column]) -> Column:
    values = []
    for dimension, field in zip(dimensions, docs.select(*dimensions).schema):
        column = F.col(dimension) if isinstance(dimension, str) else dimension
        value = (
            column if isinstance(field.dataType, NumericType) else F.xxhash64(column)
        ).cast("double")
        values.append(F.when(column.isNotNull() & (F.abs(value) < math.inf), value))
    return F.array(*values)


def _min_max_aggregates(array_col: str, num_dimensions: int) -> list[Column]:
    return [
        F.array(F.min(F.col(array_col)[dim]), F.max(F.col(array_col)[dim]))
        for dim in range(num_dimensions)
    ]


def _with_split_keys(
    rows: DataFrame, ranges: list[list], shard_bytes: float, scratch: Scratch
) -> DataFrame:
    """Add a split key per dimension. Duplicate texts that fit in one shard share keys, so they are never separated."""
    groups = rows.groupBy("text_hash").agg(
        F.count("*").alias("copies"),
        (F.sum("size") > shard_bytes).alias("is_heavy"),
        F.array(*(F.min(F.col("values")[dim]) for dim in range(len(ranges)))).alias(
            "group_values"
        ),
    )
    joined = rows.join(scratch.save(groups.filter("copies > 1")), "text_hash", "left")
    values = F.when(~F.col("is_heavy"), F.col("group_values")).otherwise(
        F.col("values")
    )
    tiebreaker = F.when(
        F.col("is_heavy"), F.xxhash64("text_hash", "doc_id", "copy")
    ).otherwise(F.col("text_hash"))
    keys = []
    for dim, (low, high) in enumerate(ranges):
        scaled = (
            (values[dim] / 2 - low / 2) / (high / 2 - low / 2)
            if low != high
            else values[dim] * 0
        )
        coordinate = F.coalesce(
            F.floor(scaled * (2**COORDINATE_BITS - 2)) + 1, F.lit(0)
        )
        keys.append(
            F.shiftleft(coordinate, TIE_BITS) + F.pmod(tiebreaker, F.lit(2**TIE_BITS))
        )
    return joined.select(*rows.drop("values").columns, F.array(*keys).alias("keys"))


def _with_shards(points: DataFrame, num_dimensions: int, shards: int) -> DataFrame:
    """Route each point to its leaf `shard`. Node n of a level covers a shard range and has children 2n and 2n + 1."""
    points, nodes = points.withColumn("node", F.lit(0)), [range(shards)]
    while any(len(node) > 1 for node in nodes):
        split = _lookup_by_node(
            _find_median_splits(
                points, _init_median_searches(points, num_dimensions, nodes)
            ),
            "dimension int, key long",
        )
        is_right = F.coalesce(
            F.col("keys")[split["dimension"]] > split["key"], F.lit(False)
        )
        points = points.withColumn("node", 2 * F.col("node") + is_right.cast("int"))
        nodes = [child for node in nodes for child in _split_shard_range(node)]
    leaves = _lookup_by_node(
        {node_id: {"shard": node.start} for node_id, node in enumerate(nodes)},
        "shard int",
    )
    return points.withColumn("shard", leaves["shard"]).drop("node")


def _split_shard_range(shards: range) -> tuple[range, range]:
    middle = (len(shards) + 1) // 2
    return shards[:middle], shards[middle:]


def _init_median_searches(
    points: DataFrame, num_dimensions: int, nodes: list[range]
) -> dict[int, _MedianSearch]:
    """Start a search over the full range of the widest dimension for each non-empty node with multiple shards."""
    searches = {}
    node_stats = points.groupBy("node").agg(
        F.count("*"), F.sum("size"), *_min_max_aggregates("keys", num_dimensions)
    )
    for node, row_count, size, *ranges in node_stats.collect():
        if len(nodes[node]) > 1:
            widest_dim = max(
                range(num_dimensions), key=lambda dim: ranges[dim][1] - ranges[dim][0]
            )
            left_bytes = (
                size * len(_split_shard_range(nodes[node])[0]) // len(nodes[node])
            )
            searches[node] = _build_median_search(
                widest_dim, *ranges[widest_dim], row_count, left_bytes
            )
    return searches


def _build_median_search(
    dimension: int, low: int, high: int, rows: int, wanted: int
) -> _MedianSearch:
    return _MedianSearch(
        dimension,
        low,
        high,
        1 if rows <= HISTOGRAM_BINS else (high - low) // HISTOGRAM_BINS + 1,
        wanted,
    )


def _find_median_splits(
    points: DataFrame, searches: dict[int, _MedianSearch]
) -> dict[int, dict]:
    """Return each node's split `dimension` and maximum left-side `key`. Each pass narrows to the median's bin."""
    splits = {}
    while searches:
        fields = "dimension int, low long, high long, bin_width long, wanted long"
        search = _lookup_by_node(
            {node: search._asdict() for node, search in searches.items()}, fields
        )
        keyed = points.select(
            "node",
            "size",
            F.col("keys")[search["dimension"]].alias("key"),
            search.alias("search"),
        )
        # Out-of-range rows go to a null bin; a filter would be pushed down and re-evaluate the tree traversal.
        bin_index = F.expr(
            "if(key BETWEEN search.low AND search.high, (key - search.low) DIV search.bin_width, NULL)"
        )
        bins = keyed.groupBy(
            "node", bin_index.alias("bin"), F.col("search.wanted").alias("wanted")
        ).agg(
            *to_aliased_columns(
                rows="count(*)", size="sum(size)", low="min(key)", high="max(key)"
            )
        )
        residuals = bins.withColumn(
            "wanted",
            F.col("wanted")
            - exclusive_prefix_sum("size", ["node"], [F.asc_nulls_last("bin")]),
        )
        for median in residuals.filter(
            "bin IS NOT NULL AND wanted >= 0 AND wanted < size"
        ).collect():
            dimension = searches.pop(median.node).dimension
            if median.low < median.high:
                searches[median.node] = _build_median_search(
                    dimension, median.low, median.high, median.rows, median.wanted
                )
            else:
                splits[median.node] = {
                    "dimension": dimension,
                    "key": median.low - (2 * median.wanted < median.size),
                }
    return splits


def _lookup_by_node(entries: Mapping[int, dict], fields: str) -> Column:
    """Return the entry for a row's node, or null. The lookup table is a single literal with a few numbers per shard."""
    lookup_json = json.dumps(
        [entries.get(node) for node in range(max(entries, default=0) + 1)]
    )
    return F.get(
        F.from_json(F.lit(lookup_json), f"array<struct<{fields}>>"), F.col("node")
    )
