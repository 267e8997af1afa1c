"""Minimum bin slack packing: fill each window in turn as fully as the remaining lengths allow.

The plan is computed from a histogram of lengths. Its size and cost depend on the window capacity,
not on the number of documents, because each pattern is repeated as often as the counts permit.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` windows, with ``contents`` mapping length to item count."""

    contents: Mapping[int, int]
    repeats: int

    @property
    def size(self) -> int:
        """Total length of the items in one window."""
        return sum(length * count for length, count in self.contents.items())


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that pack exactly ``histogram[length]`` items per length up to ``capacity``.

    Each window starts with the longest remaining item, which is the hardest to place later.
    """
    remaining = Counter(histogram)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        contents = solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        contents[longest] += 1
        repeats = min(remaining[length] // count for length, count in contents.items())
        for length, count in contents.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield PackingPattern(contents, repeats)


def solve_subset_sum(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> Counter:
    """Return the item counts per length that maximize the total without exceeding ``capacity``.

    ``lengths`` must be sorted ascending. Uses bitset dynamic programming, where bit ``s`` is set if
    the sum ``s`` is reachable. Items are added longest first in chunks of 1, 2, 4, etc. (binary
    splitting), stopping as soon as ``capacity`` is reachable. Backtracking selects a chunk only
    when required, which saves the short items for later windows.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, steps = 1, []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        remaining = min(available[length], capacity // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            steps.append((length, chunk_size, reachable))
            reachable |= (reachable << length * chunk_size) & capacity_mask
            remaining -= chunk_size
            chunk_size *= 2
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, chunk_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += chunk_size
            total -= length * chunk_size
    return selected
