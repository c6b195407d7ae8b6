"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016).

Phase 1 refines the suffix groups until all suffixes in a group share the same longest Lyndon prefix. Phase 2 sorts
the suffixes within each group. Both phases process a text's groups sequentially, so the work is vectorized across
texts: each step processes the next group of every text.
"""

from typing import NamedTuple

import numpy as np

from hallwatch.llm.arrays import lengths_to_segment_ids, ranges, find_runs


class _GroupingStep(NamedTuple):
    """One finalized group per text. Each suffix is ``repeats`` copies of its Lyndon prefix, then suffix ``rest``."""

    suffixes: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray


class _SuffixGroups:
    """An ordered partition of suffixes. Each group is identified by its start index in the suffix array.

    Member lists are written once, in text order, when a group is created. Stale entries are filtered out on read.
    """

    def __init__(self, first_symbols: np.ndarray):
        num_suffixes = len(first_symbols)
        self.of_suffix, self.size, self._list_start, self._list_length = np.empty(
            (4, num_suffixes), np.int64
        )
        self.ending_at = np.empty(num_suffixes + 1, np.int64)
        self._lists = np.empty(2 * num_suffixes, np.int64)
        self._listed = 0
        suffixes = first_symbols.argsort(kind="stable")
        starts, sizes = find_runs(first_symbols[suffixes])
        self._make(starts, suffixes, starts, sizes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        lengths = self._list_length[groups]
        candidates = self._lists[ranges(self._list_start[groups], lengths)]
        return candidates[self.of_suffix[candidates] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, levels: np.ndarray) -> None:
        """Move suffixes into new groups directly above their current groups, one per level, ordered by level."""
        keys = self.of_suffix[suffixes] << 32 | levels
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, moved_counts = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self.size[old_groups] -= moved_counts
        old_ends = old_groups + self.size[old_groups]
        is_nonempty = old_ends > old_groups
        self.ending_at[old_ends[is_nonempty]] = old_groups[is_nonempty]
        starts, sizes = find_runs(keys)
        self._make(
            ranges(old_ends, moved_counts)[starts], suffixes[order], starts, sizes
        )

    def _make(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of_suffix[suffixes] = groups.repeat(sizes)
        self.size[groups] = self._list_length[groups] = sizes
        self.ending_at[groups + sizes] = groups
        self._list_start[groups] = self._listed + starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def build_suffix_arrays(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of texts ``data[offsets[i]:offsets[i + 1]]``, as positions in ``data``."""
    lengths = np.diff(offsets) + 1
    text_ids = lengths_to_segment_ids(lengths)
    # Prepend a sentinel smaller than any byte to each text. It also terminates the preceding text.
    symbols = np.insert(
        np.frombuffer(data, np.uint8).astype(np.int16) + 1, offsets[:-1], 0
    )
    sentinels = offsets + np.arange(len(offsets))
    order = _order_groups(
        _group_by_lyndon_prefix(text_ids << 9 | symbols, sentinels), len(symbols)
    )
    return np.delete(order - text_ids - 1, sentinels[:-1])


def _group_by_lyndon_prefix(
    first_symbols: np.ndarray, sentinels: np.ndarray
) -> list[_GroupingStep]:
    """Group suffixes by their longest Lyndon prefix, finalizing the groups in descending order.

    The known prefixes of all unfinished suffixes partition the text into segments. Prefixes in the highest group
    are complete. Each run of them is merged into the segment to its left, which belongs to the previous smaller
    suffix. That suffix then has a longer prefix than the rest of its group and is promoted above them.
    """
    groups = _SuffixGroups(first_symbols)
    segment_end = np.arange(1, len(first_symbols) + 1)
    previous_segment = np.arange(-1, len(first_symbols))
    lower_bounds = sentinels[:-1] + 1
    current_groups = sentinels[1:]
    steps = []
    while (unfinished := current_groups > lower_bounds).any():
        lower_bounds = lower_bounds[unfinished]
        current_groups = groups.ending_at[current_groups[unfinished]]
        suffixes = groups.members(current_groups)
        ends = segment_end[suffixes]
        # Within a run of adjacent segments, the segment end minus the cumulative length is constant.
        run_starts, lengths = find_runs(ends - (ends - suffixes).cumsum())
        previous_smaller = previous_segment[suffixes[run_starts]]
        rest = ends[run_starts + lengths - 1]
        repeats = (run_starts + lengths).repeat(lengths) - np.arange(len(suffixes))
        steps.append(
            _GroupingStep(
                suffixes,
                repeats,
                rest.repeat(lengths),
                current_groups,
                groups.size[current_groups],
            )
        )
        segment_end[previous_smaller], previous_segment[rest] = rest, previous_smaller
        groups.promote(previous_smaller, lengths)
    return steps


def _order_groups(steps: list[_GroupingStep], num_suffixes: int) -> np.ndarray:
    """Sort within each group, lowest group first. A suffix's ``rest`` is in a lower group, so it is already ranked."""
    order = np.zeros(num_suffixes, np.int64)
    rank = np.zeros(num_suffixes + 1, np.int64)
    for step in reversed(steps):
        keys = (step.groups.repeat(step.sizes) + step.repeats) << 32 | rank[step.rest]
        suffixes = step.suffixes[keys.argsort()]
        positions = ranges(step.groups, step.sizes)
        order[positions], rank[suffixes] = suffixes, positions
    return order
