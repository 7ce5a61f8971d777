"""Tokenize batches of texts, encoding each distinct word only once.

Byte-level tokenizers split a text into words before applying merges, so a text's token ids are the
concatenation of its words' ids. Words repeat so often that caching them is several times faster
than encoding each text.
"""

import json
import os
import string
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from newsdesk.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    hash_segments,
    lengths_to_offsets,
    cache_per_worker,
)

ID_TYPE = np.dtype("<u4")
WORD_CACHE_BYTES = 40 << 20
WORDS_PER_TEXT = 128

# The concatenated token ids of several texts, and the offsets that delimit each text.
RaggedIds = tuple[np.ndarray, np.ndarray]

# Pre-tokenization patterns of byte-level tokenizers, with and without a word's leading space.
LEADING_SPACE_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_SLOT_BITS = 22
_SEPARATOR = "<|endoftext|>"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def flatten_id_lists(id_lists: Iterable[list[int]]) -> RaggedIds:
    """Flatten lists of token ids into a single array with offsets."""
    id_lists = list(id_lists)
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
        list(map(len, id_lists))
    )


class CachedWordEncoder:
    """Encodes texts by splitting at boundaries no token can span and caching each word's ids.

    `encode_words` is called on cache misses. If the tokenizer `definition` is not known to support
    per-word encoding, it receives whole texts instead.
    """

    def __init__(
        self,
        definition: dict,
        encode_words: Callable[[list[str]], RaggedIds],
        memory_bytes: int = WORD_CACHE_BYTES,
    ) -> None:
        self.cuts = _build_split_table(definition)
        self.encode_words = encode_words
        self.memory_bytes = memory_bytes
        # Maps a word's hash slot to its cache entry. Unused slots point to the empty word.
        self.entry_of = np.zeros(1 << _SLOT_BITS, np.int32)
        self.words = self.ids = pa.array([b""])

    def encode(self, texts: pa.Array) -> RaggedIds:
        """Return the token ids of the texts, with per-text offsets."""
        data, offsets = to_bytes_and_offsets(texts)
        bounds = self._word_bounds(data, offsets)
        words = to_binary_array(data, bounds).dictionary_encode()
        ids, word_offsets = to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(bounds, offsets)] // ID_TYPE.itemsize,
        )

    def encode_documents(self, texts: pa.Array, eos_id: int) -> RaggedIds:
        """Like `encode`, with `eos_id` appended to every text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        split_types = self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(split_types)] = split_types == _CUT_BEFORE
        is_boundary[1 : len(split_types) + 1] |= split_types == _CUT_BETWEEN
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        slots = hash_segments(*to_bytes_and_offsets(words)) >> 64 - _SLOT_BITS
        entries = self.entry_of[slots]
        is_hit = pc.equal(self.words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(~is_hit)
        new_ids = to_binary_array(
            *self.encode_words(new_words.cast(pa.string()).to_pylist())
        )
        # No eviction: frequent words appear early, so a full cache already holds the useful ones.
        if self.words.nbytes + self.ids.nbytes < self.memory_bytes:
            to_insert = np.flatnonzero(entries[~is_hit] == 0)
            self.entry_of[slots[~is_hit][to_insert]] = len(self.words) + np.arange(
                len(to_insert)
            )
            self.words = pa.concat_arrays([self.words, new_words.take(to_insert)])
            self.ids = pa.concat_arrays([self.ids, new_ids.take(to_insert)])
        indices = (
            np.where(is_hit, len(new_ids) + np.cumsum(is_hit), np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([new_ids, self.ids.take(entries[is_hit])]).take(indices)


def library_encoder(definition: str) -> CachedWordEncoder:
    """Build an encoder from `tokenizers` JSON that never adds special tokens, pads or truncates."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_token_ids = {
        token["content"]: token["id"] for token in config["added_tokens"]
    }
    separator_id = (
        added_token_ids.get(_SEPARATOR) if _supports_per_word_encoding(config) else None
    )

    def encode_batch(texts: list[str]) -> RaggedIds:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return flatten_id_lists(encoding.ids for encoding in encodings)

    def encode_words(words: list[str]) -> RaggedIds:
        """Encode many words as one text, each followed by a separator token, to reduce calls."""
        if separator_id is None or _SEPARATOR in "".join(words):
            return encode_batch(words)
        chunks = (
            words[i : i + WORDS_PER_TEXT] for i in range(0, len(words), WORDS_PER_TEXT)
        )
        ids, _ = encode_batch([_SEPARATOR.join([*chunk, ""]) for chunk in chunks])
        ends = np.flatnonzero(ids == separator_id)
        return np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])

    return CachedWordEncoder(config, encode_words)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], CachedWordEncoder]:
    """Read a tokenizer file on the driver and return a getter for the per-worker encoder."""
    return cache_per_worker(
        spark, partial(library_encoder, Path(tokenizer_path).read_text("utf-8"))
    )


def _build_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of whether a text can be split before or between two adjacent bytes."""
    split_table = np.zeros((256, 256), np.uint8)
    if _supports_per_word_encoding(definition):
        split_table[ord(" "), ord("!") :] = _CUT_BEFORE
        split_table[ord(" "), _UNICODE_SPACE_LEAD_BYTES] = 0
        letters = string.ascii_letters.encode()
        delimiters = f"{string.punctuation}\n".encode()
        split_table[np.ix_(list(letters), list(delimiters))] = _CUT_BETWEEN
        for token in definition["added_tokens"]:
            for pair in pairwise(f" {token['content']}".encode()):
                split_table[pair] = 0
    return split_table.ravel()


def _supports_per_word_encoding(definition: dict) -> bool:
    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def is_per_word_normalizer(step: dict) -> bool:
        collapses_spaces = (step.get("pattern"), step.get("content")) == (
            {"Regex": r"\s+"},
            " ",
        )
        return step["type"] in ("NFC", "Lowercase") or collapses_spaces

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True)
        return (step.get("pattern"), step.get("invert")) == (
            {"Regex": BARE_WORD_PATTERN},
            True,
        ) and (step["behavior"] == "Removed")

    def matches_literally(token: dict) -> bool:
        return not any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )

    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        bool(pre_tokenizers)
        and is_word_splitter(pre_tokenizers[0])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(
            map(
                is_per_word_normalizer,
                get_steps(definition["normalizer"], "normalizers"),
            )
        )
        and all(map(matches_literally, definition["added_tokens"]))
    )
