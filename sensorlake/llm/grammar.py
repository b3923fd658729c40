"""Re-Pair compression for a shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression")."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import mix64, sizes_to_offsets, concat_ranges

# A rule takes about as much storage as four symbols, so rarer pairs are not worth replacing.
MIN_PAIR_COUNT = 6
# Each pass replaces the most frequent pair and all pairs whose count is within this factor of it.
_PASS_SPREAD = 16
_RARE_PAIR_RANK = 0


@dataclass(frozen=True)
class Grammar:
    """A sequence of token ids compressed into a shorter sequence of symbols.

    Symbol ``s`` is a terminal for the id ``alphabet[s]`` or, past the end of the alphabet, a nonterminal whose rule
    expands to two earlier symbols.
    """

    alphabet: np.ndarray
    left: np.ndarray  # First symbol of each rule.
    right: np.ndarray  # Second symbol of each rule.
    rule_lengths: np.ndarray  # Number of ids that each rule expands to.
    symbols: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, using the stored rule lengths to expand only the symbols in range."""
        lengths = np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths.astype(np.int64)]
        )
        offsets = sizes_to_offsets(lengths[self.symbols])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return self.alphabet[:0]
        first = np.searchsorted(offsets, start, "right") - 1
        range_symbols = self.symbols[first : np.searchsorted(offsets, stop)].astype(
            np.int64
        )

        unique_symbols = np.flatnonzero(np.bincount(range_symbols))
        expansion_offsets = np.zeros(len(lengths), np.int64)
        expansion_offsets[unique_symbols] = sizes_to_offsets(lengths[unique_symbols])[
            :-1
        ]
        ids = self._spell(unique_symbols, lengths)[
            concat_ranges(expansion_offsets[range_symbols], lengths[range_symbols])
        ]
        return ids[start - offsets[first] : stop - offsets[first]]

    def _spell(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expand all the given symbols one level at a time and return their concatenated ids."""
        offsets = sizes_to_offsets(lengths[symbols])
        ids = np.empty(offsets[-1], self.alphabet.dtype)
        offsets = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            ids[offsets[is_terminal]] = self.alphabet[symbols[is_terminal]]
            rule_ids = symbols[~is_terminal] - len(self.alphabet)
            offsets = offsets[~is_terminal]
            symbols = np.concatenate(
                [self.left[rule_ids], self.right[rule_ids]], dtype=np.int64
            )
            offsets = np.concatenate([offsets, offsets + lengths[self.left[rule_ids]]])
        return ids


def build_grammar(ids: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Replace frequent adjacent pairs with new symbols until no pair occurs ``MIN_PAIR_COUNT`` times.

    ``offsets`` marks document boundaries, which no rule crosses. Each pass replaces many pairs; where two overlap, the
    more frequent takes precedence. A position whose pair is too rare can never hold a frequent one, so each pass scans
    fewer positions than the last, and only pairs adjacent to a replacement are re-encoded.
    """
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    symbols = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    keep_mask = np.ones(len(ids), bool)
    left = right = np.zeros(0, np.int32)
    lengths = np.ones(len(alphabet), np.int64)

    has_predecessor = np.ones(len(ids) + 1, bool)
    has_predecessor[offsets] = False
    right_pos = np.flatnonzero(has_predecessor)
    left_pos = right_pos - 1
    pair_ids = _assign_pair_ids(symbols[left_pos], symbols[right_pos])
    while len(left_pos):
        ranks, min_selected_rank = _rank_pairs(pair_ids)
        overlaps_next = np.append(right_pos[:-1] == left_pos[1:], False)
        selected, rule_ids = _select_replacements(
            ranks, min_selected_rank, overlaps_next
        )

        representatives = np.zeros(rule_ids.max(initial=-1) + 1, np.int64)
        representatives[rule_ids] = selected
        new_left = symbols[left_pos[representatives]]
        new_right = symbols[right_pos[representatives]]
        symbols[left_pos[selected]] = len(lengths) + rule_ids
        keep_mask[right_pos[selected]] = False
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        lengths = np.append(lengths, lengths[new_left] + lengths[new_right])

        with_successor = selected[overlaps_next[selected]]
        left_pos[with_successor + 1] = left_pos[with_successor]
        ranks[selected] = _RARE_PAIR_RANK
        # Changed pairs contain a new symbol, so they cannot equal an unchanged pair, which reuses its rank as its id.
        is_changed = np.zeros(len(ranks), bool)
        is_changed[with_successor + 1] = is_changed[
            selected[overlaps_next[selected - 1]] - 1
        ] = True
        is_active = ranks != _RARE_PAIR_RANK
        changed_idx = np.flatnonzero(is_changed & is_active)
        active_idx = np.flatnonzero(is_active)
        ranks[changed_idx] = (
            ranks.max()
            + 1
            + _assign_pair_ids(
                symbols[left_pos[changed_idx]], symbols[right_pos[changed_idx]]
            )
        )
        left_pos = left_pos[active_idx]
        right_pos = right_pos[active_idx]
        pair_ids = ranks[active_idx]
    return Grammar(
        alphabet,
        left,
        right,
        lengths[len(alphabet) :],
        symbols[np.flatnonzero(keep_mask)],
    )


def _assign_pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode symbol pairs as zero-based ids, so that equal pairs share an id."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _rank_pairs(pair_ids: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the rank of the pair at each position, and the minimum rank selected for this pass.

    Selected pairs are ranked by ascending frequency. Pairs deferred to a later pass each have a rank below the minimum,
    and pairs that are too rare share ``_RARE_PAIR_RANK``.
    """
    counts = np.bincount(pair_ids)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    is_selected = counts[frequent] >= counts.max() // _PASS_SPREAD
    deferred = frequent[~is_selected]
    selected = frequent[is_selected]
    # Break ties by hash. In pair id order, a repeated passage could shrink by only one pair per pass.
    selected = selected[
        np.lexsort((mix64(selected.astype(np.uint64)), counts[selected]))
    ]
    pair_ranks = np.full(len(counts), _RARE_PAIR_RANK, np.int32)
    pair_ranks[np.concatenate([deferred, selected])] = (
        _RARE_PAIR_RANK + 1 + np.arange(len(frequent))
    )
    return pair_ranks[pair_ids], _RARE_PAIR_RANK + 1 + len(deferred)


def _select_replacements(
    ranks: np.ndarray, min_selected_rank: int, overlaps_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-overlapping positions to replace in this pass, and the id of the new rule for each."""
    overlaps = overlaps_next[:-1]
    is_selected = ranks >= min_selected_rank
    # In a run of identical symbols, skip every second pair.
    repeats = np.flatnonzero(overlaps & is_selected[1:] & (ranks[1:] == ranks[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    is_selected[repeats[(repeats - run_starts) % 2 == 0]] = False
    is_selected[:-1] &= ~(overlaps & (ranks[1:] > ranks[:-1]))
    is_selected[1:] &= ~(overlaps & (ranks[:-1] > ranks[1:]))

    selected = np.flatnonzero(is_selected)
    # The most frequent pair keeps at least half of its occurrences, so every pass makes progress.
    meets_min_count = np.bincount(ranks[selected]) >= MIN_PAIR_COUNT // 2
    selected = selected[meets_min_count[ranks[selected]]]
    return selected, (np.cumsum(meets_min_count) - 1)[ranks[selected]]
