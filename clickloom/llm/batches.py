"""Helpers for running NumPy and Arrow code on Spark partitions and groups."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

Batches = Iterable[pa.RecordBatch]
TEXT_BYTES_PER_SLICE = 2**21


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function to the Arrow batches of each partition."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply a function to each group as one Arrow table. The caller is responsible for bounding the group size."""
    add_library_to_worker_path(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library's location on the driver to the workers' PYTHONPATH, in case it was not shipped to them."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to `TEXT_BYTES_PER_SLICE` of `text`. A larger document gets its own slice."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            get_bytes_and_offsets(batch["text"])[1], TEXT_BYTES_PER_SLICE
        ):
            yield batch.slice(start, end - start)


def split_ranges_by_size(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Given item offsets, yield `(start, end)` ranges that fit in `max_size` or hold a single oversized item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield start, end
        start = end


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes and the offsets of their boundaries."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `values`, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given item lengths, return each flattened element's parent item index and its position within that item."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning all words in order and the word count per text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), np.diff(
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize like `split_lowercase_words`, but return a 64-bit hash in place of each word."""
    words, counts = split_lowercase_words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64)[encoded.indices.to_numpy()], counts
