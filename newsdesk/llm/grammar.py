"""Re-Pair compression of a sequence of ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces all
frequent pairs rather than one at a time; when two overlap, the more frequent takes precedence.
"""

from typing import NamedTuple

import numpy as np

from newsdesk.llm.batches import lengths_to_offsets

# Storing a rule takes two symbols and a length, so replacing a rarer pair would save no space.
MIN_PAIR_COUNT = 4
MIN_GAIN_PER_PASS = 0.02

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIN_TABLE_BITS = 16


class Grammar(NamedTuple):
    """A straight-line grammar and its compressed `sequence` of symbols.

    A symbol `s` below `len(terminals)` represents the id `terminals[s]`. Every other symbol is a
    rule that produces its `left` symbol followed by its `right` and expands to `lengths` ids.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Decode `symbols` to ids, using expansion lengths to find each child's output offset."""
        first_rule = len(self.terminals)
        symbol_lengths = self._widths()
        offsets = lengths_to_offsets(symbol_lengths[symbols])
        leaves = np.empty(offsets[-1], np.uint32)
        offsets = offsets[:-1]
        while len(symbols):
            leaves[offsets] = symbols
            nonterminals = np.flatnonzero(symbols >= first_rule)
            rules = symbols[nonterminals] - first_rule
            offsets = offsets[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + symbol_lengths[left]])
        return self.terminals[leaves]

    def slices(self, ranges: list[tuple[int, int]]) -> list[np.ndarray]:
        """Return the ids in each range of positions, expanding only the symbols that overlap it."""
        offsets = lengths_to_offsets(self._widths()[self.sequence])
        results = []
        for start, end in ranges:
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets, end)
            ids = self.expand(self.sequence[first:last])
            results.append(ids[start - offsets[first] : end - offsets[first]])
        return results

    def _widths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.terminals), np.uint32), self.lengths])


def compress(ids: np.ndarray, min_gain: float = MIN_GAIN_PER_PASS) -> Grammar:
    """Replace pairs until a pass shortens the sequence by no more than the fraction `min_gain`."""
    terminals = np.flatnonzero(np.bincount(ids)).astype(np.uint32)
    id_to_symbol = np.zeros(int(terminals.max(initial=0)) + 1, np.uint32)
    id_to_symbol[terminals] = np.arange(len(terminals))
    sequence = id_to_symbol[ids]
    lengths = np.ones(len(terminals), np.uint32)
    rules = np.zeros((0, 2), np.uint32)
    while len(sequence) > MIN_PAIR_COUNT:
        prev_length = len(sequence)
        sequence, new_rules = _replace_pairs(sequence, first_new=len(lengths))
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
        if prev_length - len(sequence) <= min_gain * prev_length:
            break
    return Grammar(
        terminals, rules[:, 0], rules[:, 1], lengths[len(terminals) :], sequence
    )


def _replace_pairs(
    sequence: np.ndarray, first_new: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass, mutating `sequence`, and return the shortened sequence and the new rules."""
    slots, ranks = _rank_pairs(sequence, symbols=first_new)
    positions = _select_non_overlapping_pairs(sequence, ranks)
    slots = slots[positions]
    # After overlaps are resolved, a pair may have too few occurrences left to justify a rule.
    is_frequent = np.bincount(slots) >= MIN_PAIR_COUNT
    replaced = np.flatnonzero(is_frequent[slots])
    positions = positions[replaced]
    rule_ids = (np.cumsum(is_frequent, dtype=np.int32) - 1)[slots[replaced]]
    rule_positions = np.zeros(np.count_nonzero(is_frequent), np.intp)
    rule_positions[rule_ids] = positions
    rules = np.column_stack([sequence[rule_positions], sequence[rule_positions + 1]])
    sequence[positions] = first_new + rule_ids
    return np.delete(sequence, positions + 1), rules


def _rank_pairs(sequence: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash table slot and frequency rank (0 if rare) of the pair at each position.

    On a collision, the slot goes to the last pair written, which is most likely the most frequent.
    The other pairs get rank 0 and are reconsidered in a later pass, which uses a different hash.
    """
    # Narrow keys and a small table fit in the CPU cache.
    key_bits = 32 if symbols <= 1 << 16 else 64
    table_bits = max((len(sequence) // 3).bit_length(), _MIN_TABLE_BITS)
    pair_keys = sequence[:-1].astype(f"uint{key_bits}")
    pair_keys <<= key_bits // 2
    pair_keys |= sequence[1:]
    # An odd multiplier maps distinct pairs to distinct keys.
    pair_keys *= _HASH_MULTIPLIER * (2 * symbols + 1) % 2**key_bits
    slots = (pair_keys >> key_bits - table_bits).astype(np.intp)
    hash_table = np.empty(1 << table_bits, pair_keys.dtype)
    hash_table[slots] = pair_keys
    owns_slot = hash_table.take(slots) == pair_keys
    slots += 1
    slots *= owns_slot
    counts = np.bincount(slots)
    counts[0] = 0
    # Break ties by slot so that every occurrence of a subsequence is paired the same way.
    frequent_slots = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    ranks = np.zeros(len(counts), np.int32)
    ranks[frequent_slots] = (
        np.minimum(counts[frequent_slots], 1 << 22) << 8 | frequent_slots & 0xFF
    )
    return slots, ranks.take(slots)


def _select_non_overlapping_pairs(
    sequence: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of frequent pairs that outrank the pairs overlapping them."""
    # In a run of one symbol, every second pair overlaps the previous one.
    repeats = np.flatnonzero(sequence[:-1] == sequence[1:])
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0)
    )
    ranks[repeats[(repeats - run_starts) % 2 == 1]] = 0

    selected = np.zeros(len(ranks), bool)
    # The second iteration fills the gaps between the pairs selected by the first.
    for _ in range(2):
        peaks = ranks > 0
        peaks[1:] &= ranks[1:] > ranks[:-1]
        peaks[:-1] &= ranks[:-1] >= ranks[1:]
        selected |= peaks
        blocked = peaks.copy()
        blocked[1:] |= peaks[:-1]
        blocked[:-1] |= peaks[1:]
        ranks *= ~blocked
    return np.flatnonzero(selected)
