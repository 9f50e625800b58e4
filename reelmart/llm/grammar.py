"""Re-Pair grammar compression (Larsson and Moffat, 2000): repeatedly replace frequent symbol pairs with new symbols."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from reelmart.llm.batches import sizes_to_offsets


@dataclass(frozen=True)
class Grammar:
    """A straight-line grammar, which generates exactly one sequence of IDs.

    The first symbols are terminals that map to the IDs in ``alphabet``. Each remaining symbol is a rule that expands
    to its ``left`` symbol followed by its ``right`` symbol. ``lengths`` holds the expanded length of each rule, and
    ``sequence`` is the start rule.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the IDs in ``[start, stop)``, using the rule lengths to expand only symbols that overlap the range."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(num_terminals, np.int64), self.lengths])
        ids = np.empty(stop - start, np.uint32)
        symbols = self.sequence
        positions = sizes_to_offsets(lengths[self.sequence])[:-1] - start
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + lengths[symbols] > 0)
            is_rule = symbols >= num_terminals
            leaves = np.flatnonzero(in_range & ~is_rule)
            internal_nodes = np.flatnonzero(in_range & is_rule)
            ids[positions[leaves]] = self.alphabet[symbols[leaves]]
            rules = symbols[internal_nodes].astype(np.int64) - num_terminals
            positions = positions[internal_nodes]
            left = self.left[rules]
            symbols = np.append(left, self.right[rules])
            positions = np.append(positions, positions + lengths[left])
        return ids


def re_pair(ids: np.ndarray, least_uses: int = 4, min_gain: float = 0.01) -> Grammar:
    """Compress a sequence of IDs into a Re-Pair grammar.

    A pair must be used at least ``least_uses`` times to become a rule, since a rule costs three integers to store and
    saves one per use. Each pass replaces many pairs at once. Iteration stops when a pass shortens the sequence by a
    fraction of ``min_gain`` or less.
    """
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1).take(ids)
    rules = np.empty((2, 0), np.int64)
    lengths = np.ones(len(alphabet), np.int64)
    # Merging symbols never makes the pair at a boundary more frequent, so positions with rare pairs can be pruned.
    positions = np.arange(len(sequence) - 1)
    while len(positions):
        pair_keys = (sequence[:-1] * len(lengths) + sequence[1:]).take(positions)
        pair_ids, pairs = pd.factorize(pair_keys, size_hint=len(positions) // 4)
        counts = np.bincount(pair_ids)
        frequent = np.flatnonzero((counts >= least_uses).take(pair_ids))
        positions = positions.take(frequent)
        pair_ids = pair_ids.take(frequent)
        non_overlapping = np.flatnonzero(
            _outranks_overlaps(positions, counts.take(pair_ids) << 32 | pair_ids)
        )
        is_selected = (
            np.bincount(pair_ids[non_overlapping], minlength=len(pairs)) >= least_uses
        )
        replaced = non_overlapping.compress(is_selected[pair_ids[non_overlapping]])

        sequence[positions[replaced]] = (len(lengths) - 1 + np.cumsum(is_selected))[
            pair_ids[replaced]
        ]
        sequence = sequence.take(
            _complement_indices(len(sequence), positions[replaced] + 1)
        )
        remaining = _complement_indices(len(positions), replaced)
        positions = positions.take(remaining) - (remaining - np.arange(len(remaining)))
        new_rules = np.stack(np.divmod(pairs[is_selected], len(lengths)))
        rules = np.hstack([rules, new_rules])
        lengths = np.append(lengths, lengths[new_rules].sum(axis=0))
        if len(replaced) <= min_gain * len(sequence):
            break
    return Grammar(alphabet, *rules, lengths[len(alphabet) :], sequence)


def _complement_indices(count: int, indices: np.ndarray) -> np.ndarray:
    """Return the integers in ``range(count)`` that are not in ``indices``."""
    mask = np.ones(count, bool)
    mask[indices] = False
    return np.flatnonzero(mask)


def _outranks_overlaps(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose pair outranks all overlapping pairs and would be replaced first."""
    overlaps_next = np.diff(positions) == 1
    # In a run of identical symbols, only every other pair can be replaced.
    run_indices = np.flatnonzero(overlaps_next & (ranks[1:] == ranks[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(run_indices, prepend=-1) > 1, run_indices - 1, 0)
    )
    ranks[run_indices[(run_indices - run_starts) % 2 == 1]] = 0
    is_local_max = ranks > 0
    is_local_max[:-1] &= ~overlaps_next | (ranks[:-1] > ranks[1:])
    is_local_max[1:] &= ~overlaps_next | (ranks[1:] > ranks[:-1])
    return is_local_max
