"""Encode texts to token ids with the ``tokenizers`` library, tokenizing each distinct word only once."""

import json
import os
import re
from array import array
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohort_release.llm.arrays import (
    RaggedArray,
    WordBatch,
    to_binary_array,
    to_ragged_bytes,
    chunk_slices,
    lengths_to_offsets,
    to_strings,
    take_rows,
)
from cohort_release.llm.frames import read_tokenizer_file

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each worker caches token ids for the first words it sees, up to this size. Frequent words appear early.
WORD_CACHE_BYTES = 24 * 1024**2

_PLAIN_WORD = r"^ ?[^\P{L}\x{10000}-\x{10FFFF}]+$"
# Byte-level vocabularies map visible Latin-1 bytes to themselves and other bytes to characters starting at U+0100.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_CHARACTERS = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
_WORDS_PER_CALL = 512
_BYTES_PER_CALL = 256 * 1024
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class TextTokenizer:
    """A tokenizer loaded from a file, with no special tokens, truncation or padding. Null text is treated as empty.

    The definition is broadcast. A broadcast value lives as long as its Python worker, so successive tasks on that
    worker reuse the loaded tokenizer and its word cache. The cache never affects the output.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = read_tokenizer_file(path, DEFAULT_TOKENIZER).decode()
        self._by_word = _encodes_words_independently(json.loads(definition))
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return each text's token ids followed by ``end_id``, as little-endian 32-bit integers."""
        if "encoder" not in (state := self._per_worker.value):
            state["encoder"] = _Encoder(state["definition"])
        if self._by_word:
            data, offsets = to_ragged_bytes(texts)
            words = WordBatch(data, offsets, _word_starts(data))
            ids, offsets = words.concatenate(
                *state["encoder"].encode_words(words.distinct)
            )
        else:
            ids, offsets = state["encoder"].encode_texts(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _Encoder:
    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = (np.empty(0, "<u4"), lengths_to_offsets([]))

    def encode_texts(self, texts: pa.Array) -> RaggedArray:
        ids, counts = [np.empty(0, "<u4")], []
        for chunk in chunk_slices(np.diff(to_ragged_bytes(texts)[1]), _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                to_strings(texts[chunk]), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
                )
            )
            counts += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(counts)

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Return token ids for an array of distinct words, encoding only the cache misses."""
        words = _to_valid_utf8(words)
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)

        misses = np.flatnonzero(cache_rows < 0)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        cache_rows[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._known_words
        ) + np.arange(len(misses))
        ids, offsets = zip(
            self._known_ids,
            self._encode_plain(plain_words),
            self._encode_joined(other_words),
        )
        all_ids = np.concatenate(ids), lengths_to_offsets(
            np.concatenate([np.diff(part) for part in offsets])
        )
        if (
            self._known_words.nbytes + plain_words.nbytes + other_words.nbytes
            <= WORD_CACHE_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, plain_words, other_words]),
                all_ids,
            )
        return take_rows(*all_ids, cache_rows)

    def _encode_plain(self, words: pa.Array) -> RaggedArray:
        """Encode plain words directly with the model, since the pre-tokenizer would not split them further."""
        data, offsets = to_ragged_bytes(words)
        byte_level_text = _BYTE_CHARACTERS.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids, id_offsets = array("I"), array("q", [0])
        for start, stop in pairwise(offsets.tolist()):
            ids.fromlist([token.id for token in tokenize(byte_level_text[start:stop])])
            id_offsets.append(len(ids))
        return np.array(ids, "<u4"), np.array(id_offsets)

    def _encode_joined(self, words: pa.Array) -> RaggedArray:
        """Encode words concatenated into longer texts, then recover word boundaries from token byte lengths."""
        data, offsets = to_ragged_bytes(words)
        is_text_start = ~np.append(_word_starts(data), False)[offsets]
        is_text_start[::_WORDS_PER_CALL] = True
        ids, _ = self.encode_texts(to_binary_array(data, offsets[is_text_start]))
        distinct_ids = np.flatnonzero(widths := np.bincount(ids))
        widths[distinct_ids] = [
            len(self._tokenizer.id_to_token(token_id))
            for token_id in distinct_ids.tolist()
        ]
        return ids, np.searchsorted(lengths_to_offsets(widths[ids]), offsets)


def _encodes_words_independently(definition: dict) -> bool:
    """Return True for plain byte-level BPE, whose regex never joins whitespace to the preceding character."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not token["lstrip"] | token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag word starts: spaces and newlines guaranteed not to follow whitespace, and periods and commas after a-z."""
    starts = (data == ord(" ")) | (data == ord("\n"))
    starts[1:] &= data[:-1] > ord(" ")
    for byte in _WIDE_SPACE_BYTES:
        starts[2:] &= data[:-2] != byte
    starts[1:] |= (
        ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    return starts


def _to_valid_utf8(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(to_strings(words), pa.large_string())
