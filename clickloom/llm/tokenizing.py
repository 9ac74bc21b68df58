"""Encode texts as token ids, without truncation, using a `tokenizers` vocabulary file."""

import json
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickloom.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    split_ranges_by_size,
)

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 2**23
BYTES_PER_CALL = 2**12
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def default_tokenizer() -> str:
    """Return the path of the byte-level vocabulary in the folder set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Pass a tokenizer file, or set TOKENIZER_DIR to the folder with byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class CachingEncoder:
    """Encoder that caches token ids per distinct word. Its output matches the tokenizer's, without special tokens.

    The byte-level pre-tokenizer always starts a new token at a space or newline before a visible character, and at a
    comma or full stop after a letter or digit. Texts can therefore be split at these boundaries and their words looked
    up in the cache. With any other kind of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word = _build_word_start_mask(json.loads(self._tokenizer.to_str()))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets of the text boundaries."""
        data, offsets = get_bytes_and_offsets(texts)
        word_offsets = self._cuts(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        bounds = id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize
        return np.insert(ids.view(ID_TYPE), bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._starts_word.any():
            whitespace = np.flatnonzero(_is_blank(data[:-1]))
            is_boundary[
                whitespace[
                    self._starts_word[data[whitespace + 1]]
                    & ~is_boundary[whitespace + 1]
                ]
            ] = True
            punctuation = 1 + np.flatnonzero(
                (data[1:] == ord(",")) | (data[1:] == ord("."))
            )
            is_boundary[punctuation[_IS_ALPHANUMERIC[data[punctuation - 1]]]] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. The first words seen are cached, covering nearly all frequent ones."""
        # Cached words that are absent from this batch all map to a sentinel slot at the end.
        cache_slots = np.full(len(words) + 1, -1)
        cache_slots[pc.index_in(self._known_words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(self._known_words))
        )
        misses = np.flatnonzero(cache_slots[:-1] < 0)
        encode_order, new_ids = self._encode_words(words.take(misses))
        cache_slots[misses[encode_order]] = len(self._known_words) + np.arange(
            len(misses)
        )
        all_words = pa.concat_arrays(
            [self._known_words, words.take(misses[encode_order])]
        )
        all_ids = pa.concat_arrays([self._known_ids, *new_ids])
        n_cached = (
            np.searchsorted(get_bytes_and_offsets(all_words)[1], MAX_CACHE_BYTES) - 1
        )
        self._known_words, self._known_ids = all_words[:n_cached], all_ids[:n_cached]
        return all_ids.take(cache_slots[:-1])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Return the word indices in encoding order, and the token ids in that same order.

        Words with a leading space or newline can follow any text, so they are concatenated and encoded in batches,
        which is much faster.
        """
        data, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        can_batch = _is_blank(data[starts]) & self._starts_word[second_bytes]
        batchable = words.filter(can_batch)
        ranges = split_ranges_by_size(
            get_bytes_and_offsets(batchable)[1], BYTES_PER_CALL
        )
        ids = [
            self._encode_each(words.filter(~can_batch)),
            *(self._encode_run(batchable[lo:hi]) for lo, hi in ranges),
        ]
        return np.argsort(can_batch, kind="stable"), ids

    def _encode_run(self, words: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(words)
        (ids,) = self._tokenize([data.tobytes()])
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            return self._encode_each(words)
        return to_binary_array(ids, np.searchsorted(token_offsets, offsets))

    def _encode_each(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [ids.tobytes() for ids in self._tokenize(words.to_pylist())], pa.binary()
        )

    def _tokenize(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]


@cache
def encoder_for(path: str) -> CachingEncoder:
    """Return the per-process encoder for a vocabulary file. The file must be readable from every executor."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(path)


def _is_blank(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _build_word_start_mask(config: dict) -> np.ndarray:
    """Return a mask of the bytes for which splitting at a preceding space or newline leaves the token ids unchanged."""
    splitter = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    mask = np.zeros(256, bool)
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    crosses_boundary = any(
        token["rstrip"] or re.search(r"[\s,.]", token["content"])
        for token in added_tokens
    )
    if is_byte_level and not (
        crosses_boundary or config["normalizer"] or config["model"].get("dropout")
    ):
        mask[ord("!") :] = True
        mask[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in added_tokens),
            ]
        ] = False
    return mask
