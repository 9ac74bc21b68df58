"""Exact substring deduplication using suffix arrays.

A single suffix array over the corpus would not fit in memory, so suffixes are partitioned by anchor (see `segments`),
which co-locates identical windows. Segments are counted before any text is shuffled: an anchor that occurs once has no
duplicates, and identical segments are collapsed into one known duplicate. The distinct segments of each anchor are then
sorted in a suffix array, where identical windows are adjacent. Anchors with too many segments are split first.

Word windows go through the same counting step. They have no fixed byte length, so their distinct segments are split
into individual windows, which are then counted.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    lengths_to_indices,
)
from clickloom.llm.columns import doc_key, text_or_empty
from clickloom.llm.partitions import repartition_by_keys
from clickloom.llm.segments import (
    find_segments,
    find_word_segments,
    split_segments,
    with_content,
)
from clickloom.llm.suffix_array import build_suffix_array
from clickloom.operators.conform import union_all
from clickloom.sinks.scratch import Scratch, materialize

BYTES_PER_SUFFIX_ARRAY = 2**15
BYTES_PER_COMPARISON = 2**22
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window_bytes: int = 400,
    whole_characters: bool = False,
    anchor_segments: int = 2048,
    window_words: int | None = None,
    keep_words: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of length `window_bytes` that also occurs at another position.

    Matches may be in any document and may overlap. All occurrences are removed, including the first. Returns every
    input row and column, plus the removed `spans` (maximal ranges, as UTF-8 byte offsets `start` and `end`) and the
    `kept` bytes; existing columns with these two names are replaced. With `whole_characters`, partial characters at
    span boundaries are also dropped, so that `kept` is valid UTF-8. See `find_duplicate_spans` for `anchor_segments`.

    With `window_words`, duplicate sequences of that many words are also removed, regardless of byte length. Words are
    split on any run of ASCII whitespace and compared with A-Z lowercased. With `keep_words`, these matches are
    reported separately in `word_spans` and do not affect `spans` or `kept`.

    Null text is treated as empty, and texts are never truncated. Duplicate rows count as duplicate text, and rows with
    null or shared ids are distinguished by their text. Empty input returns an empty result.
    """

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans.to_pylist())
        return pa.array(
            (
                _remove_spans(text.as_py(), ranges, whole_characters)
                for text, ranges in pairs
            ),
            pa.binary(),
        )

    duplicate_spans = find_duplicate_spans(
        docs, window_bytes, anchor_segments, window_words, keep_words
    )
    span_cols = duplicate_spans.drop("doc_key").columns
    keyed_docs = docs.select(
        doc_key(), F.struct("*").dropFields(*span_cols, "kept").alias("document")
    )
    joined = keyed_docs.join(duplicate_spans, "doc_key", "left")
    annotated = joined.selectExpr(
        "document.*", *(f"coalesce({name}, array()) AS {name}" for name in span_cols)
    )
    text = text_or_empty().cast("binary")
    # Only send texts with spans to the Python UDF, to keep its batches small.
    return annotated.withColumn(
        "kept",
        F.coalesce(remove_spans_udf(F.when(F.size("spans") > 0, text), "spans"), text),
    )


def find_duplicate_spans(
    docs: DataFrame,
    window_bytes: int = 400,
    anchor_segments: int = 2048,
    window_words: int | None = None,
    keep_words: bool = False,
) -> DataFrame:
    """Return `doc_key`, `spans` and optionally `word_spans` for documents that contain duplicate substrings.

    See `remove_duplicate_substrings` for the matching rules. Each suffix array holds at most `anchor_segments` segments
    per anchor, which bounds task memory.
    """
    if not 1 <= window_bytes <= 2**16:
        raise ValueError("A window must have from 1 to 65,536 bytes")
    if window_words is not None and not 1 <= window_words <= 2**16:
        raise ValueError("A window must have from 1 to 65,536 words")
    texts = docs.select(doc_key(), text_or_empty())
    anchor_bytes = -(-window_bytes // 2)
    with Scratch(docs.sparkSession) as scratch:
        segments, span_dfs = (
            find_segments(texts, window_bytes, anchor_bytes).withColumn(
                "of_words", F.lit(False)
            ),
            [],
        )
        if window_words:
            word_segments = find_word_segments(
                texts.withColumn("start", F.lit(0)), window_words, -(-window_words // 2)
            )
            segments = segments.unionByName(
                word_segments.withColumn("of_words", F.lit(True))
            )
        while True:
            duplicate_spans, candidates, anchors = _deduplicate_segments(
                scratch.save(segments), scratch
            )
            if "content" not in candidates.columns:
                candidates = scratch.save(with_content(candidates, texts))
                if window_words:
                    span_dfs.append(
                        _find_matching_word_spans(
                            candidates.filter("of_words"), window_words, scratch
                        )
                    )
                    candidates = candidates.filter("NOT of_words")
            is_skewed = (F.col("variants") > anchor_segments) & F.lit(
                anchor_bytes < window_bytes
            )
            matches = _find_matching_byte_spans(
                candidates.join(anchors.filter(~is_skewed), "anchor"), window_bytes
            )
            span_dfs += [
                duplicate_spans,
                scratch.save(matches).withColumn("of_words", F.lit(False)),
            ]
            if anchors.filter(is_skewed).isEmpty():
                return materialize(_merge_spans(union_all(span_dfs), keep_words))
            skewed_segments = candidates.join(
                anchors.filter(is_skewed), "anchor", "left_semi"
            )
            segments, anchor_bytes = split_segments(
                skewed_segments, window_bytes, anchor_bytes
            )
            segments = segments.withColumn("of_words", F.lit(False))


def _deduplicate_segments(
    segments: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the spans of duplicate segments, one segment per variant still to be compared, and their anchors.

    Each aggregate is materialised before it is joined back, so that adaptive query execution can split skewed anchors.
    """
    variant_keys = ["anchor", "digest"]
    shared_anchors = scratch.save(
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = scratch.save(segments.join(shared_anchors, "anchor", "left_semi"))
    first_segment = F.min(F.struct(*candidates.drop(*variant_keys).columns)).alias(
        "first"
    )
    variants = scratch.save(
        candidates.groupBy(*variant_keys).agg(
            F.count("*").alias("copies"), first_segment
        )
    )
    anchors = variants.groupBy("anchor").agg(
        F.count("*").alias("variants"),
        F.min("copies").alias("fewest_copies"),
        F.min(F.struct("first.doc_key.text_hash", "first.start")).alias("leader"),
    )
    anchors = scratch.save(anchors.filter("variants > 1 AND fewest_copies = 1"))
    duplicates = candidates.join(
        variants.filter("copies > 1"), variant_keys, "left_semi"
    )
    pending = variants.join(anchors, "anchor", "left_semi").select(
        *variant_keys, "first.*"
    )
    # Duplicate rows share a key, so deduplicate their spans before they land in the same window partition.
    return (
        duplicates.selectExpr(
            "doc_key.*", "start", "start + length AS end", "of_words"
        ).distinct(),
        pending,
        anchors,
    )


def _find_matching_word_spans(
    segments: DataFrame, window_words: int, scratch: Scratch
) -> DataFrame:
    """Return the spans of word windows that occur more than once in the given segments."""
    segment_texts = segments.selectExpr("doc_key", "start", "string(content) AS text")
    windows = scratch.save(
        find_word_segments(segment_texts, window_words, window_words)
    )
    duplicate_keys = scratch.save(
        windows.groupBy("anchor", "digest").count().filter("count > 1").drop("count")
    )
    matches = windows.join(duplicate_keys, duplicate_keys.columns, "left_semi")
    return matches.selectExpr(
        "doc_key.*", "start", "start + length AS end", "true AS of_words"
    )


def _find_matching_byte_spans(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Find duplicate byte spans, keeping all segments of an anchor in the same suffix array.

    Anchors are ordered by their position in a representative text (`leader`), so the overlapping segments of two
    near-duplicates go into the same array and their bytes are sorted only once.
    """

    def search_partition(batches: Batches) -> Batches:
        for chunk in _chunk_segments(batches):
            yield _find_repeats_in_regions(
                _merge_overlapping_segments(chunk), window_bytes
            )

    shuffled = repartition_by_keys(
        segments,
        "leader.text_hash",
        F.expr(f"leader.start DIV {BYTES_PER_SUFFIX_ARRAY}"),
    )
    ordered = shuffled.sortWithinPartitions("leader", "anchor").select(
        "anchor", "doc_key.*", "start", "content"
    )
    return map_batches(
        ordered, search_partition, "doc_id long, text_hash long, start int, end int"
    )


def _chunk_segments(batches: Batches) -> Iterator[list[dict]]:
    chunk, chunk_bytes = [], 0
    for _, segments in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("anchor")
    ):
        for segment in segments:
            chunk.append(segment)
            chunk_bytes += len(segment["content"])
        if chunk_bytes >= BYTES_PER_SUFFIX_ARRAY:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _merge_overlapping_segments(segments: list[dict]) -> list[dict]:
    """Merge overlapping segments within each text, so that no window is indexed twice and matched against itself."""
    regions_by_doc = {}
    for segment in sorted(segments, key=itemgetter("start")):
        regions = regions_by_doc.setdefault(
            (segment["doc_id"], segment["text_hash"]), []
        )
        overlap = (
            regions[-1]["start"] + len(regions[-1]["content"]) - segment["start"]
            if regions
            else -1
        )
        if overlap < 0:
            regions.append(segment)
        else:
            regions[-1]["content"] += segment["content"][overlap:]
    return [region for regions in regions_by_doc.values() for region in regions]


def _find_repeats_in_regions(regions: list[dict], window_bytes: int) -> pa.RecordBatch:
    """Return the spans covered by windows that match an adjacent entry in the regions' suffix array."""
    text = b"".join(region["content"] for region in regions)
    lengths = np.array([len(region["content"]) for region in regions])
    region_ids, positions = lengths_to_indices(lengths)
    suffix_array = build_suffix_array(text)
    suffix_array = suffix_array[
        (positions + window_bytes <= lengths[region_ids])[suffix_array]
    ]
    windows = np.ndarray(
        len(text) - window_bytes + 1, f"V{window_bytes}", text, strides=(1,)
    )
    # A padding slot after each region prevents runs from merging across region boundaries.
    is_duplicate = np.zeros(len(text) + len(regions), bool)
    step = BYTES_PER_COMPARISON // window_bytes
    for first in range(0, len(suffix_array), step):
        starts = suffix_array[first : first + step + 1]
        sorted_windows = windows[starts]
        matches = np.flatnonzero(sorted_windows[1:] == sorted_windows[:-1])
        is_duplicate[(starts + region_ids[starts])[np.r_[matches, matches + 1]]] = True
    region_offsets = lengths_to_offsets(lengths + 1)
    spans = []
    for first, end in (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).tolist()
    ):
        region_id = np.searchsorted(region_offsets, first, side="right") - 1
        start = regions[region_id]["start"] + first - int(region_offsets[region_id])
        spans.append(
            regions[region_id]
            | {"start": start, "end": start + end - first + window_bytes - 1}
        )
    return pa.RecordBatch.from_pylist(spans, _SPAN_SCHEMA)


def _merge_spans(spans: DataFrame, keep_words: bool) -> DataFrame:
    partition_cols = ["doc_id", "text_hash", "stays"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    # Repartition by document once, so that the window functions and aggregations share a single shuffle.
    partitioned = spans.withColumn(
        "stays", F.col("of_words") & F.lit(keep_words)
    ).repartition("doc_id", "text_hash")
    with_run_starts = partitioned.withColumn("opens", F.col("start") > prev_max_end)
    runs = with_run_starts.withColumn(
        "run", F.count_if("opens").over(cumulative_window)
    ).groupBy(*partition_cols, "run")
    merged = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    spans_by_doc = merged.groupBy("doc_id", "text_hash").agg(
        F.expr("sort_array(collect_list(span) FILTER (WHERE NOT stays)) AS spans"),
        F.expr("sort_array(collect_list(span) FILTER (WHERE stays)) AS word_spans"),
    )
    keyed_spans = spans_by_doc.select(
        F.struct("doc_id", "text_hash").alias("doc_key"), "spans", "word_spans"
    )
    return keyed_spans if keep_words else keyed_spans.drop("word_spans")


def _remove_spans(text: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    if not spans:
        return text
    bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
    pieces = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    return b"".join(
        piece.decode(errors="ignore").encode() if whole_characters else piece
        for piece in pieces
    )
