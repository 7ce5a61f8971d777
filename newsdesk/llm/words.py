"""Word hashing utilities for operators that compare or weight word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsdesk.llm.batches import (
    to_bytes_and_offsets,
    hash_segments,
    lengths_to_offsets,
    splitmix64_mix,
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the index of its source text.

    A word is a run of letters, combining marks and digits of any script. Hashes ignore case.
    """
    # Replace all other non-ASCII characters with spaces so word boundaries can be found per byte.
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = to_bytes_and_offsets(normalized)
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[: len(data)])
    ends = np.flatnonzero(in_word & ~continues_word[1 : len(data) + 1]) + 1
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return hash_segments(data[in_word], lengths_to_offsets(ends - starts)), text_indices


def hash_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, offsets: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams within each text, and the index of each one's source text.

    `offsets` are positions relative to the first word: (0, 1) is a bigram, and (0, 2) skips a word.
    """
    count = max(len(word_hashes) - offsets[-1], 0)
    ngrams = word_hashes[:count]
    for offset in offsets[1:]:
        ngrams = (
            splitmix64_mix(ngrams + np.uint64(offset))
            ^ word_hashes[offset : offset + count]
        )
    same_text = text_indices[:count] == text_indices[len(word_hashes) - count :]
    return ngrams[same_text], text_indices[:count][same_text]


class HashIndex:
    """An index for bulk lookups of hashes in sorted, distinct `keys`."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.shift = np.uint64(64 - min(len(keys).bit_length() + 8, 24))
        # Prefilter on the leading bits to reject most hashes without a binary search.
        self.possible = np.zeros(1 << 64 - int(self.shift), bool)
        self.possible[keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching hashes and their indices in `keys`."""
        positions = np.flatnonzero(self.possible[(hashes >> self.shift).view(np.int64)])
        key_indices = np.searchsorted(self.keys, hashes[positions]).clip(
            max=len(self.keys) - 1
        )
        found = self.keys[key_indices] == hashes[positions]
        return positions[found], key_indices[found]
