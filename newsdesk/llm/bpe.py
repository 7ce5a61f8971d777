"""Byte-pair encoding and decoding with the vocabulary and merges of a byte-level tokenizer."""

import json
import re
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from newsdesk.llm.batches import (
    to_bytes_and_offsets,
    select_id_and_text,
    lengths_to_offsets,
    cache_per_worker,
    spans,
    slice_text_batches,
)
from newsdesk.llm.tokens import (
    LEADING_SPACE_WORD_PATTERN,
    CachedWordEncoder,
    flatten_id_lists,
)

_TOMBSTONE = -1


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize documents into `doc_id` and token `ids`, adding `decoded` text if `decode` is set.

    Special tokens in the text are recognized, but none are added. Null or empty text produces no
    ids, and there is no length limit. Ties between pairs are merged leftmost first. Each input row
    produces exactly one output row, including duplicates and rows with a null id, so empty input
    produces empty output. Other columns are ignored.
    """
    definition = _read_tokenizer_definition(tokenizer_path)
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_build_word_encoder, definition)
    )
    get_vocabulary = cache_per_worker(
        docs.sparkSession, partial(Vocabulary, definition)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            id_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )
            decoded = {"decoded": get_vocabulary().decode(id_lists)} if decode else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": id_lists, **decoded}
            )

    output_schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if decode else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, output_schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    bytes become replacement characters.
    """
    definition = _read_tokenizer_definition(tokenizer_path)
    get_vocabulary = cache_per_worker(
        encoded.sparkSession, partial(Vocabulary, definition)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in spans(batch["ids"].offsets.to_numpy()):
                texts = get_vocabulary().decode(batch["ids"][start:end])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "text": texts}
                )

    projected = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<bigint>) AS ids"
    )
    return projected.mapInArrow(decode_batches, "doc_id bigint, text string")


class Vocabulary:
    """Maps token ids to their byte sequences."""

    def __init__(self, definition: dict) -> None:
        char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
        token_bytes = {
            token_id: bytes(map(char_to_byte.__getitem__, token))
            for token, token_id in definition["model"]["vocab"].items()
        }
        for token in definition["added_tokens"]:
            token_bytes[token["id"]] = token["content"].encode()
        self.unknown = max(token_bytes) + 1
        self.spellings = pa.array(
            [token_bytes.get(i, b"") for i in range(self.unknown + 1)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to a string by concatenating its tokens' bytes."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where(ids < 0, self.unknown, np.minimum(ids, self.unknown))
        data, token_offsets = to_bytes_and_offsets(self.spellings.take(ids))
        bounds = token_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            str(data[start:end], "utf-8", "replace") for start, end in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())


class MergeTable:
    """Encodes text by applying ranked merges to the bytes of each word."""

    def __init__(self, definition: dict) -> None:
        vocab = definition["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in definition["model"]["merges"]
        )
        self.byte_ids = [vocab[char] for char in _byte_alphabet()]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged_ids: list[int] = []
        for rank, (left, right) in enumerate(pairs):
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged_ids.append(vocab[left + right])
        self.special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        self.specials = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        # Other regex engines use different Unicode versions and so classify letters differently.
        self.words = pre_tokenizers.Split(Regex(LEADING_SPACE_WORD_PATTERN), "isolated")

    def encode(self, text: str) -> list[int]:
        """Return the token ids for `text`."""
        ids = []
        for part in self.specials.split(text):
            if part in self.special_ids:
                ids.append(self.special_ids[part])
            else:
                for word, _ in self.words.pre_tokenize_str(part):
                    ids += self.merge(word.encode())
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Merge a word's symbols in rank order, breaking ties leftmost first, in O(n log n).

        The symbols form a doubly linked list. Each merge pushes the two pairs it creates onto a
        heap. Entries for the pairs it invalidates stay in the heap and are skipped when popped.
        """
        get_rank, length = self.ranks.get, len(word)
        # The last symbol is a sentinel; the first symbol's previous index of -1 also points to it.
        symbols = [*map(self.byte_ids.__getitem__, word), _TOMBSTONE]
        prev_index = list(range(-1, length))
        next_index = list(range(1, length + 2))
        ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, left) for left, rank in ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = self.merged_ids[rank]
            symbols[right] = _TOMBSTONE
            predecessor = prev_index[left]
            successor = next_index[right]
            next_index[left], prev_index[successor] = successor, left
            if (rank := get_rank((symbols[predecessor], merged))) is not None:
                heappush(heap, (rank, predecessor))
            if (rank := get_rank((merged, symbols[successor]))) is not None:
                heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _build_word_encoder(definition: dict) -> CachedWordEncoder:
    table = MergeTable(definition)
    return CachedWordEncoder(
        definition, lambda words: flatten_id_lists(map(table.encode, words))
    )


def _read_tokenizer_definition(tokenizer_path: str) -> dict:
    definition = json.loads(Path(tokenizer_path).read_text("utf-8"))
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or definition["normalizer"]
        or any(map(model.get, model_options))
        or any(
            token[flag] for token in definition["added_tokens"] for flag in token_flags
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return definition


def _byte_alphabet() -> list[str]:
    """Return each byte's character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]
