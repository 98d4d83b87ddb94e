"""Bin packing over a length histogram, so that runtime depends only on the bin capacity."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, each holding ``contents[length]`` items per length."""

    contents: Counter
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Apply an optimality-preserving reduction, then pack the rest with best-fit decreasing."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Apply the Martello-Toth (1990) reduction and return the fixed bins and remaining items.

    A set of at most three items is fixed as a bin when it dominates every other feasible set
    containing its first item. Removing items preserves dominance, so the set is fixed as many
    times as it occurs. The search repeats until the instance cannot be reduced further.
    """
    counts, fixed_patterns = +Counter(histogram), []
    lengths = sorted(counts)
    while True:
        previous_count = len(fixed_patterns)
        for length in lengths[::-1]:
            while counts[length] and (
                dominant := _find_dominant_set(length, lengths, counts, capacity)
            ):
                contents = Counter(dominant)
                n_bins = min(
                    counts[member] // per_bin for member, per_bin in contents.items()
                )
                fixed_patterns.append(BinPattern(contents, n_bins))
                for member, per_bin in contents.items():
                    counts[member] -= per_bin * n_bins
                    if not counts[member]:
                        lengths.remove(member)
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, +counts


def _find_dominant_set(
    length: int, lengths: list[int], counts: Counter, capacity: int
) -> list[int]:
    """Return a provably dominant set containing an item of ``length``, or an empty list."""
    residual = capacity - length
    feasible_lengths = lengths[: bisect_right(lengths, residual)]

    def iter_other_items(sizes):
        return (
            size
            for size in sizes
            for _ in range(min(3, counts[size] - (size == length)))
        )

    smallest = list(islice(iter_other_items(feasible_lengths), 3))
    if not smallest:
        return [length]
    largest = next(iter_other_items(reversed(feasible_lengths)))
    if largest == residual or len(smallest) == 1 or sum(smallest[:2]) > residual:
        return [length, largest]
    if len(smallest) == 3 and sum(smallest) <= residual:
        return []

    items = list(iter_other_items(feasible_lengths))
    pairs = [
        (items[partner_idx], item)
        for idx, item in enumerate(items)
        if (partner_idx := bisect_right(items, residual - item, hi=idx) - 1) >= 0
    ]
    if all(sum(pair) <= largest for pair in pairs):
        return [length, largest]
    second, first = pairs[-1]
    if first == largest and all(
        pair[0] <= second or sum(pair) <= first for pair in pairs
    ):
        return [length, first, second]
    return []


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack items, longest first, into the fullest bin that fits, updating equal bins in bulk."""
    open_bins: list[tuple[int, BinPattern]] = []

    def get_residual(entry: tuple[int, BinPattern]) -> int:
        return entry[0]

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(open_bins, length, key=get_residual)
            is_new = idx == len(open_bins)
            residual, old = (
                (capacity, BinPattern(Counter(), remaining))
                if is_new
                else open_bins.pop(idx)
            )
            per_bin = min(residual // length, remaining)
            n_bins = min(old.bins, remaining // per_bin)
            remaining -= n_bins * per_bin
            updated = BinPattern(old.contents + Counter({length: per_bin}), n_bins)
            insort(open_bins, (residual - per_bin * length, updated), key=get_residual)
            if n_bins < old.bins and not is_new:
                insort(
                    open_bins,
                    (residual, BinPattern(old.contents, old.bins - n_bins)),
                    key=get_residual,
                )
    return [pattern for _, pattern in open_bins]
