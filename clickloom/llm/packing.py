"""Packing tokenised documents into training sequences by first-fit decreasing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import (
    to_binary_array,
    map_groups,
    lengths_to_offsets,
    lengths_to_indices,
    slice_text_batches,
)
from clickloom.llm.columns import doc_id, text_or_empty
from clickloom.llm.shared_ids import salt_skewed_ids
from clickloom.llm.tokenizing import ID_TYPE, default_tokenizer, encoder_for

PIECE_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    sequence_tokens: int = 1024,
    tokenizer: str | None = None,
    eos_id: int = 0,
    group_bytes: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents, append `eos_id` to each, and pack them into sequences of at most `sequence_tokens`.

    Only documents longer than a sequence are split, into full sequences and a remainder. Documents are hashed into
    groups of about `group_bytes` that are packed independently, so the text is shuffled once and the result does not
    depend on the input partitioning. Rows with the same id share a group unless their total size exceeds one.

    Returns one row per piece: `doc_id`, `copy` (0-based index among rows with the same id), `start` and `length` in the
    document, `doc_tokens`, `sequence_id` (unique, not consecutive), `offset` in the sequence, and the token `ids` as
    little-endian 32-bit integers.

    Null or empty text yields only the EOS token. Duplicate rows are all packed, and null ids are treated as a single
    id. Pieces of equal length are ordered by document id. Other columns are ignored, and empty input gives an empty
    result.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer = tokenizer or default_tokenizer()

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "copy", "text")]
        )
        encoded = [
            encoder_for(tokenizer).encode(batch["text"], eos_id)
            for batch in slice_text_batches(group.to_batches())
        ]
        doc_tokens = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        doc_indices, piece_indices = lengths_to_indices(
            -(-doc_tokens // sequence_tokens)
        )
        lengths = np.minimum(
            doc_tokens[doc_indices] - piece_indices * sequence_tokens, sequence_tokens
        )
        bins, offsets = first_fit_decreasing(lengths, sequence_tokens)
        _, copy_indices = lengths_to_indices(
            group["doc_id"].value_counts().field("counts").to_numpy()
        )
        columns = {
            "doc_id": group["doc_id"].take(doc_indices),
            "copy": pc.coalesce(group["copy"], copy_indices).take(doc_indices),
            "start": piece_indices * sequence_tokens,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": (group["group"][0].as_py() << 32) + bins,
            "offset": offsets,
            "ids": to_binary_array(
                np.concatenate([ids for ids, _ in encoded]), lengths_to_offsets(lengths)
            ),
        }
        return pa.table(columns)

    texts, total_bytes = salt_skewed_ids(
        docs.select(doc_id(), text_or_empty()), group_bytes
    )
    group_hash = F.xxhash64(F.lit(seed), "doc_id", "copy")
    grouped = texts.withColumn(
        "group", F.pmod(group_hash, F.lit(total_bytes // group_bytes + 1))
    )
    return map_groups(grouped, ["group"], pack_group, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, its pieces' `doc_ids` and `offsets`, and token `ids`.

    The ids are padded to `sequence_tokens`, unless the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    padded_length = f"if(bit_count(n_tokens) = 1, n_tokens, {sequence_tokens})"
    concatenated = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))"
    padded = f"rpad({concatenated}, int({padded_length}) * {ID_TYPE.itemsize}, X'{np.array(pad_id, ID_TYPE).tobytes().hex()}')"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"{padded} AS ids",
    )


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the first bin they fit in; return each item's bin and offset within it.

    The bins are the leaves of a tournament tree whose nodes store the maximum remaining capacity in their subtree, so
    the first bin that fits is found in a single root-to-leaf traversal.
    """
    num_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - remaining[node]
        remaining[node] -= length
        while (node := node // 2) and (
            child_max := max(remaining[2 * node], remaining[2 * node + 1])
        ) != remaining[node]:
            remaining[node] = child_max
    return bins, offsets
