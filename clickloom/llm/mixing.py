"""Block-level mixing of sources to target weights, using only Spark's built-in functions.

Each source's documents are concatenated in a seeded random order and split into blocks with a fixed word count. Each
output shard samples how many of its slots go to each source. A source's draws are numbered across shards and mapped
through a per-epoch pseudorandom permutation of its blocks, so blocks are sampled without replacement within an epoch.
A join on the block index then fills the slots; the text itself is not shuffled until it is requested.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.columns import doc_key, text_or_empty
from clickloom.llm.copies import join_to_duplicates, number_duplicates
from clickloom.llm.partitions import repartition_by_keys
from clickloom.llm.prefix_sums import (
    hash_bucket,
    exclusive_prefix_sum,
    with_exclusive_prefix_sum,
)
from clickloom.sinks.scratch import Scratch, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PERMUTATION_ROUNDS = 16
DRAWS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Mix:
    """The result of `mix_sources`.

    Attributes:
        documents: One row per input row: `doc_id`, `source`, `size` in words, `source_size`, the source's `target`,
            and the number of words sampled from the document (`taken`), including repeats.
        pieces: The mixed stream, with one row per document span in a block: `shard`, `slot` in the shard, `offset` in
            the block, `doc_id`, `epoch`, the span's `start` and `length` in the document (in words), and `origin`,
            which `build_mixed_documents` uses to join back to the input row.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 512,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> Mix:
    """Allocate `total_share` of the total word count across sources by weight, and sample each `source` to its target.

    `weights` maps sources to weights (0 if unlisted), or is an expression over `source`, `source_size` and
    `source_rank` (0-based, in code point order, nulls last). Targets are capped at `max_epochs` times the source size,
    and the excess is redistributed by weight. Per-shard multinomial counts are conditioned on the targets and each
    source's last block is truncated, so every source meets its target to the nearest word. The result depends on the
    seed, not on the partitioning. Targets are computed in a single task from one row per source, so the number of
    sources should be at most in the millions.

    A null source is treated as a separate source. Null or empty text contributes no words, and long texts span multiple
    blocks. Duplicate rows, however many, and rows with a null id are treated as ordinary documents, each with its own
    random position. Other columns are ignored, and empty input gives an empty mix.
    """
    if total_share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "The share must not be negative, and epochs, blocks and shards must be at least 1"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = number_duplicates(
            docs.select(_row_key(), F.col("source").cast("string"), size), scratch
        )
        sources = materialize(
            _with_draws(
                _compute_source_targets(doc_sizes, weights, total_share, max_epochs),
                block_words,
            )
        )
        source_stats = sources.selectExpr(
            "source AS name", "source_rank", "source_size", "target"
        )
        ranked = doc_sizes.join(
            source_stats, F.col("source").eqNullSafe(F.col("name"))
        ).drop("name")
        sort_hash = F.xxhash64(F.lit(seed), "row_key", "copy")
        order_by = [sort_hash, "row_key", "copy"]
        doc_offsets = materialize(
            with_exclusive_prefix_sum(
                ranked,
                "first_word",
                "size",
                ["source_rank"],
                hash_bucket(sort_hash),
                order_by,
            )
        )
    slots = _assign_slots(
        _compute_shard_counts(sources, shard_blocks, seed),
        sources,
        block_words,
        shard_blocks,
        seed,
    )
    # Slots are exploded from the tiny sources table; without the hint, Spark underestimates and broadcasts them.
    joined = slots.hint("merge").join(
        _split_into_blocks(doc_offsets, block_words), ["source_rank", "block"]
    )
    pieces = joined.filter("offset < words").withColumn(
        "length", F.expr("least(length, words - offset)")
    )
    join_keys = ["source_rank", "first_word", "size"]
    documents = doc_offsets.join(
        pieces.groupBy(*join_keys).agg(F.sum("length").alias("taken")),
        join_keys,
        "left",
    )
    origin = F.struct("row_key", "copy", "size").alias("origin")
    return Mix(
        documents.selectExpr(
            "row_key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
        ),
        pieces.select(
            "shard",
            "slot",
            "offset",
            "row_key.doc_id",
            "epoch",
            "start",
            "length",
            origin,
        ),
    )


def build_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return one row per sampled document and epoch, with all input columns.

    If an epoch samples only some blocks of a document, `text` contains only their words, each with its trailing
    whitespace. Unsampled documents are omitted, and repeated documents keep their id.
    """
    spans = F.sort_array(F.collect_list(F.struct("start", "length"))).alias("stretches")
    samples = mix.pieces.groupBy("origin", "epoch").agg(
        spans, F.sum("length").alias("taken")
    )
    samples = materialize(samples.select("origin.*", "stretches", "taken"))

    def extract_spans(words: Column) -> Column:
        return F.flatten(
            F.transform(
                "stretches",
                lambda span: F.slice(words, span["start"] + 1, span["length"]),
            )
        )

    # Passing the words as a function argument splits the text once rather than once per span.
    sampled_words = F.transform(
        F.array(F.regexp_extract_all("document.text", F.lit(rf"{WORD_PATTERN}\s*"), 0)),
        extract_spans,
    )[0]
    text = F.when(F.col("taken") == F.col("size"), F.col("document.text")).otherwise(
        F.array_join(sampled_words, "")
    )
    sampled_docs = join_to_duplicates(
        docs.select(_row_key(), F.struct("*").alias("document")), samples, "row_key"
    )
    return sampled_docs.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of 0 to `size - 1` determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway), which supports any size without lookup tables or retries.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), size) - position, size)
        return F.when(
            F.xxhash64(key, round_num, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index.cast("long"), swap_or_not
    )


def _row_key() -> Column:
    return doc_key(F.col("source").cast("string")).alias("row_key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Mapping | Column, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` word count. The unpartitioned windows only process one row per source."""
    if not isinstance(weights, Column):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        weights = F.coalesce(*weight_cases, F.lit(0.0))
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "source_rank",
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
    )
    cap = F.col("source_size") * max_epochs
    sources = sources.withColumn(
        "weight", F.greatest(weights.cast("double"), F.lit(0.0))
    )
    # Water-filling: sources reach their caps in this order. `level` is the remaining words per unit of weight once
    # all earlier sources are capped. It rises while the caps are binding and falls afterwards, so take its maximum.
    cap_order = [F.try_divide(cap, "weight").asc_nulls_last(), "source_rank"]
    global_window = Window.partitionBy()
    remaining_words = F.sum("source_size").over(
        global_window
    ) * total_share - exclusive_prefix_sum(cap, [], cap_order)
    remaining_window = Window.orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("source_rank")
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_words, F.sum("weight").over(remaining_window))
    )
    allocation = F.coalesce(
        F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
    )
    return levels.withColumn("target", F.least(allocation, cap.cast("double"))).drop(
        "level"
    )


def _with_draws(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word `quota`, its `blocks` and `draws` counts, its global draw offset and the total draws."""
    with_counts = sources.selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"(source_size + {block_words - 1}) DIV {block_words} AS blocks",
        "if(quota = 0, 0, quota DIV source_size * blocks"
        f" + (quota % source_size + {block_words - 1}) DIV {block_words}) AS draws",
    )
    total_draws = F.sum("draws").over(Window.partitionBy())
    return with_counts.withColumns(
        {
            "draws_before": exclusive_prefix_sum("draws", [], ["source_rank"]),
            "all_draws": total_draws,
        }
    )


def _compute_shard_counts(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Compute each source's slot `count` per `shard` by sampling without replacement from all sources' draws."""
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.col("draws") - 1, F.lit(DRAWS_PER_CHUNK))
    ).alias("chunk")
    chunks = sources.filter("draws > 0").select(
        "source_rank", "draws", "draws_before", "all_draws", chunk_starts
    )
    draw = F.expr(
        f"explode(sequence(chunk, least(chunk + {DRAWS_PER_CHUNK}, draws) - 1))"
    )
    draws = repartition_by_keys(chunks, "source_rank", "chunk").withColumn("draw", draw)
    permuted = draws.withColumn(
        "slot",
        permute_index(
            F.col("draws_before") + F.col("draw"), F.col("all_draws"), F.lit(seed)
        ),
    )
    return permuted.groupBy(
        F.expr(f"slot DIV {shard_blocks}").alias("shard"), "source_rank"
    ).count()


def _assign_slots(
    counts: DataFrame,
    sources: DataFrame,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a source, `epoch`, `block` and word limit (`words`) to each `slot` of each `shard`."""
    with_offsets = (
        counts.hint("merge")
        .join(sources, "source_rank")
        .withColumns(
            {
                "first_draw": exclusive_prefix_sum("count", ["source_rank"], ["shard"]),
                "first_slot": exclusive_prefix_sum("count", ["shard"], ["source_rank"]),
            }
        )
    )
    slots = repartition_by_keys(with_offsets, "shard", "source_rank").selectExpr(
        "*", "explode(sequence(0, count - 1)) AS nth"
    )
    slots = slots.selectExpr(
        "shard",
        "source_rank",
        "first_slot + nth AS slot",
        f"least(all_draws - shard * {shard_blocks}, {shard_blocks}) AS slots",
        "(first_draw + nth) DIV blocks AS epoch",
        "(first_draw + nth) % blocks AS turn",
        f"source_size DIV {block_words} AS full_blocks",
        f"quota - epoch * source_size - turn * {block_words} AS words",
        f"xxhash64({seed}, source_rank, epoch) AS epoch_key",
        f"xxhash64({seed}, shard) AS shard_key",
    )
    # A source's partial block comes last in each epoch, so the words sampled so far follow from the draw index alone.
    draw_index = F.col("turn")
    full_blocks = F.col("full_blocks")
    block = F.when(
        draw_index < full_blocks,
        permute_index(draw_index, full_blocks, F.col("epoch_key")),
    ).otherwise(draw_index)
    slot = permute_index(F.col("slot"), F.col("slots"), F.col("shard_key"))
    # `block` is never null; coalesce marks it non-nullable so Spark does not recompute it for a pre-join null check.
    return slots.withColumns({"block": F.coalesce(block, F.lit(0)), "slot": slot})


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split each source's documents at block boundaries, returning one row per span."""
    block_range = f"sequence(first_word DIV {block_words}, (first_word + size - 1) DIV {block_words})"
    doc_blocks = doc_offsets.filter("size > 0").selectExpr(
        "*", f"explode({block_range}) AS block"
    )
    return doc_blocks.selectExpr(
        "source_rank",
        "block",
        "row_key",
        "copy",
        "first_word",
        "size",
        f"greatest(first_word - block * {block_words}, 0) AS offset",
        f"greatest(block * {block_words} - first_word, 0) AS start",
        f"least(size - start, {block_words} - offset) AS length",
    )
