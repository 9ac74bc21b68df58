"""Binary file format for a tokenised corpus, with random access to any token without decoding adjacent ones.

    <folder>/manifest/       Parquet: `file`, `start` (global token offset), `n_docs` and `n_tokens` for each file
    <folder>/tokens/*.dac    token files, with documents sorted by ascending id

Each file is a sequence of little-endian 64-bit words: `MAGIC`, the section count, the section lengths in words, and the
sections. The sections hold the document ids, the documents' token offsets, and the five arrays of each
`direct_codes.Level`. Documents with a null id come first and have no entry in the first section.
"""

import re
from collections.abc import Iterator
from itertools import batched
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import direct_codes
from clickloom.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    split_ranges_by_size,
    slice_text_batches,
)
from clickloom.llm.columns import doc_id, text_or_empty
from clickloom.llm.direct_codes import WORD, Level
from clickloom.llm.partitions import repartition_by_keys
from clickloom.llm.prefix_sums import with_exclusive_prefix_sum
from clickloom.llm.tokenizing import default_tokenizer, encoder_for
from clickloom.sinks.folders import Folder
from clickloom.sinks.scratch import staged

MAGIC = int.from_bytes(b"DACTOKS1", "little")
TOKENS_PER_READ = 2**16


class TokenFile:
    """Reader for a single token file. Local files are memory-mapped, so pages are loaded on demand."""

    def __init__(self, uri: str):
        storage, path = _resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if isinstance(storage, fs.LocalFileSystem)
            else storage.open_input_file(path)
        ) as file:
            words = np.frombuffer(file.read_buffer(), WORD)
        if not len(words) or words[0] != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        section_sizes, body = np.split(words[2:], [int(words[1])])
        if section_sizes.sum() != len(body):
            raise ValueError(f"{uri} does not have the length that its header states")
        ids, offsets, *level_arrays = np.split(
            body, lengths_to_offsets(section_sizes)[1:-1]
        )
        self.offsets = offsets.view("<i8")
        self.doc_ids = pa.concat_arrays(
            [
                pa.nulls(len(offsets) - 1 - len(ids), pa.int64()),
                pa.array(ids.view("<i8")),
            ]
        )
        self._levels = [
            Level(*level) for level in batched(level_arrays, len(Level._fields))
        ]

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions in the file."""
        positions = np.asarray(positions, np.int64)
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(f"The file has {len(self)} tokens")
        return direct_codes.decode_at(self._levels, positions)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    file_tokens: int = 2**22,
) -> DataFrame:
    """Tokenise the documents, append `end_id` to each, write them to a new shared folder and return its manifest.

    The writer rolls over to a new file once a batch of documents brings the current one to `file_tokens`. Each task
    attempt uses unique file names and the manifest is committed last, so files from failed attempts are never read.

    Null or empty text is encoded as just `end_id`, and a document is never truncated or split across files. Duplicate
    rows are all written. Rows that share an id are ordered by the XXH64 of their text and may span multiple files, and
    null ids sort first. Other columns are ignored, and empty input returns an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_path = tokenizer_path or default_tokenizer()
    if Folder(spark, folder).has("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    files_uri = Folder(spark, f"{folder}/tokens").uri

    def write(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for file_index, chunks in enumerate(
            _iter_file_contents(batches, tokenizer_path, end_id, file_tokens)
        ):
            file_name = f"{partition_id:07}-{file_index:05}-{uuid4().hex}.dac"
            counts = _write_file(f"{files_uri}/{file_name}", *zip(*chunks))
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "file": file_name, **counts}]
            )

    with staged(
        map_batches(
            _sort_documents(docs),
            write,
            "part long, file string, n_docs long, n_tokens long",
        )
    ) as files:
        manifest = with_exclusive_prefix_sum(
            files, "start", "n_tokens", [], F.col("part"), ["file"]
        )
        manifest.select("file", "start", "n_docs", "n_tokens").write.parquet(
            f"{folder}/manifest"
        )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and little-endian 32-bit `ids`."""
    files_uri = Folder(spark, f"{folder}/tokens").uri

    def read(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile(f"{files_uri}/{entry['file']}")
            for start, end in split_ranges_by_size(file.offsets, TOKENS_PER_READ):
                offsets = file.offsets[start : end + 1]
                columns = {
                    "doc_id": file.doc_ids[start:end],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        file.take(np.arange(offsets[0], offsets[-1])),
                        offsets - offsets[0],
                    ),
                }
                yield pa.record_batch(columns)

    manifest = repartition_by_keys(spark.read.parquet(f"{folder}/manifest"), "start")
    return map_batches(
        manifest, read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Sort documents globally. Identical rows are salted by source partition id, which is stable across task retries."""
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(
        doc_id(), text_or_empty(), F.spark_partition_id().alias("origin")
    )
    return (
        texts.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )


def _iter_file_contents(
    batches: Batches, tokenizer_path: str, end_id: int, file_tokens: int
) -> Iterator[list[tuple]]:
    chunks, n_tokens = [], 0
    for batch in slice_text_batches(batches):
        token_ids, offsets = encoder_for(tokenizer_path).encode(batch["text"], end_id)
        chunks.append(
            (batch["doc_id"].drop_null().to_numpy().copy(), np.diff(offsets), token_ids)
        )
        n_tokens += len(token_ids)
        if n_tokens >= file_tokens:
            yield chunks
            chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _write_file(
    uri: str, doc_ids: tuple, lengths: tuple, token_ids: tuple
) -> dict[str, int]:
    offsets = lengths_to_offsets(np.concatenate(lengths))
    sections = [np.concatenate(doc_ids).astype("<i8"), offsets.astype("<i8")]
    sections += [
        array
        for level in direct_codes.encode(np.concatenate(token_ids))
        for array in level
    ]
    storage, path = _resolve_filesystem(uri)
    storage.create_dir(path.rpartition("/")[0])
    with storage.open_output_stream(path) as file:
        for array in [
            np.array([MAGIC, len(sections), *map(len, sections)], WORD),
            *sections,
        ]:
            file.write(array.tobytes())
    return {"n_docs": len(offsets) - 1, "n_tokens": int(offsets[-1])}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
