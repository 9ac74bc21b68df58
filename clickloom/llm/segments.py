"""Split texts into overlapping segments so that identical windows always get the same key.

A *window* is any `window_bytes` consecutive bytes of one text. Its *anchor* is its minimizer: the substring of length
`anchor_bytes` with the lowest hash, which depends only on the window's content. A *segment* covers the consecutive
windows that share one anchor. Every window belongs to exactly one segment, and identical windows belong to segments
with identical anchors.

The same applies to word windows, with word hashes in place of bytes.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
    hash_words,
)
from clickloom.llm.columns import KEY_TYPE

SEGMENT_SCHEMA = f"doc_key {KEY_TYPE}, start int, length int, anchor_at int, anchor long, digest long"
WINDOWS_PER_STEP = 2**16
BANDS = 16
_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**20 - 1)


def find_segments(texts: DataFrame, window_bytes: int, anchor_bytes: int) -> DataFrame:
    """Segment texts `(doc_key, text)` and return each segment's byte range, anchor offset, anchor hash and `digest`."""

    def segment_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            buffer = data.tobytes()
            for (
                text_indices,
                starts,
                ends,
                anchor_positions,
                anchor_hashes,
            ) in _iter_segments(data, offsets, window_bytes, anchor_bytes):
                digests = [
                    xxhash.xxh3_64_intdigest(buffer[start:end])
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                columns = {
                    "doc_key": batch["doc_key"].take(text_indices),
                    "start": (starts - offsets[text_indices]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "anchor_at": (anchor_positions - starts).astype(np.int32),
                    "anchor": anchor_hashes.view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                }
                yield pa.record_batch(columns)

    return map_batches(texts, segment_batches, SEGMENT_SCHEMA)


def find_word_segments(
    spans: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Segment text spans `(doc_key, start, text)` like `find_segments`, using word windows. Offsets remain in bytes."""

    def segment_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            word_hashes, word_counts = hash_words(batch["text"])
            data, offsets = get_bytes_and_offsets(batch["text"])
            bounds = _find_word_boundaries(data, offsets) + np.repeat(
                batch["start"].to_numpy() - offsets[:-1], word_counts
            )
            (word_starts, word_ends), buffer = bounds.astype(np.int32), memoryview(
                word_hashes
            )
            chunks = _iter_segments(
                word_hashes, lengths_to_offsets(word_counts), window_words, anchor_words
            )
            for text_indices, starts, ends, anchor_positions, anchor_hashes in chunks:
                digests = [
                    xxhash.xxh3_64_intdigest(buffer[start:end])
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                columns = {
                    "doc_key": batch["doc_key"].take(text_indices),
                    "start": word_starts[starts],
                    "length": word_ends[ends - 1] - word_starts[starts],
                    "anchor_at": word_starts[anchor_positions] - word_starts[starts],
                    "anchor": anchor_hashes.view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                }
                yield pa.record_batch(columns)

    return map_batches(spans, segment_batches, SEGMENT_SCHEMA)


def with_content(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the bytes of each segment as `content`, reading each text once."""

    def extract_content(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            segment_batch = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = (
                np.repeat(offsets[:-1], batch["wanted"].value_lengths())
                + segment_batch["start"].to_numpy()
            )
            contents = [
                data[start : start + length].tobytes()
                for start, length in zip(
                    starts.tolist(), segment_batch["length"].to_pylist()
                )
            ]
            yield segment_batch.append_column(
                "content", pa.array(contents, pa.binary())
            )

    segment_struct = F.struct(*segments.columns)
    segments_by_doc = segments.groupBy("doc_key").agg(
        F.collect_list(segment_struct).alias("wanted")
    )
    joined = (
        texts.dropDuplicates(["doc_key"])
        .join(segments_by_doc, "doc_key")
        .select("text", "wanted")
    )
    return map_batches(
        joined,
        extract_content,
        f"{segments.schema.toNullable().toDDL()}, content binary",
    )


def split_segments(
    segments: DataFrame, window_bytes: int, anchor_bytes: int
) -> tuple[DataFrame, int]:
    """Split segments with `content` into smaller ones with longer anchors, and return them with the new anchor length.

    Windows are grouped into bands by anchor offset, the number of bytes before the anchor. The substring common to all
    windows in a band becomes the new anchor. Identical windows have the same anchor offset, so they still share a key.
    After a few splits, the anchor is the whole window.
    """
    num_offsets = window_bytes - anchor_bytes + 1
    band_width = -(-num_offsets // BANDS)
    new_anchor_bytes = window_bytes - band_width + 1
    bands_expr = f"sequence((anchor_at - length + {window_bytes}) DIV {band_width}, anchor_at DIV {band_width})"
    banded = segments.selectExpr("*", f"explode({bands_expr}) AS band").selectExpr(
        "doc_key",
        "start",
        f"int(greatest(anchor_at - (band + 1) * {band_width} + 1, 0)) AS skipped",
        f"int(least(anchor_at - band * {band_width} + {window_bytes}, length)) - skipped AS length",
        f"int(anchor_at - least(band * {band_width}, {num_offsets - band_width})) - skipped AS anchor_at",
        "content",
    )
    banded = banded.withColumn(
        "content", F.expr("substring(content, skipped + 1, length)")
    )
    subsegments = banded.selectExpr(
        "doc_key",
        "start + skipped AS start",
        "length",
        "anchor_at",
        f"xxhash64(substring(content, anchor_at + 1, {new_anchor_bytes})) AS anchor",
        "xxhash64(length, content) AS digest",
        "content",
    )
    return subsegments, new_anchor_bytes


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Segment concatenated texts in chunks, yielding text indices, starts, ends, anchor positions and anchor hashes."""
    # Exclusive upper bound on the window start positions in each text.
    start_limits = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    text_bounds = np.union1d(offsets, start_limits)
    chunk_start = 0
    num_windows = len(data) - window_bytes + 1
    while chunk_start < num_windows:
        chunk_end = min(chunk_start + WINDOWS_PER_STEP + window_bytes, num_windows)
        hashes = _rolling_hashes(
            data[chunk_start : chunk_end + window_bytes - 1], anchor_bytes
        )
        min_positions = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)
        anchor_changes = chunk_start + np.flatnonzero(
            np.r_[
                True, min_positions[1:] != min_positions[:-1], chunk_end == num_windows
            ]
        )
        bounds = np.union1d(
            anchor_changes,
            text_bounds[
                slice(*np.searchsorted(text_bounds, [chunk_start, anchor_changes[-1]]))
            ],
        )
        text_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        within_text = bounds[:-1] < start_limits[text_indices]
        starts = bounds[:-1][within_text]
        ends = bounds[1:][within_text] + window_bytes - 1
        anchor_positions = min_positions[starts - chunk_start]
        yield text_indices[
            within_text
        ], starts, ends, chunk_start + anchor_positions, hashes[anchor_positions]
        chunk_start = anchor_changes[-1]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a two-row array of word start and end offsets in concatenated texts, splitting on ASCII whitespace."""
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    within_word = np.zeros(len(data) + 1, bool)
    within_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    within_word[offsets] = False
    return np.stack(
        [
            np.flatnonzero(is_word_byte & ~within_word[:-1]),
            np.flatnonzero(is_word_byte & ~within_word[1:]) + 1,
        ]
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every `width` consecutive bytes."""
    powers, inverses = _powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
        : len(data) - width + 1
    ]


@cache
def _powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64))
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width = covered_width + step
    return (minima & _POSITION_MASK).view(np.int64)
