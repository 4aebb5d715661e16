"""Bin packing by bin completion, a branch-and-bound search (Korf, 2002 and 2003).

Each search level fills one bin with the largest remaining item and one of its undominated
completions, fullest first. A branch is pruned when its unavoidable waste means it cannot improve
on the best solution so far. Best-fit decreasing provides the initial solution, and completes the
branch at a few depths to find better ones. Items are tracked only by size, so equal-sized items
never cause branching.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np

EXTRA_SEARCH_STEPS = 10_000


@dataclass
class _SearchLevel:
    """One bin in the current branch. Its other completions are generated only on backtracking."""

    bound: int
    contents: list[int]
    untried: Iterator[list[int]] | None = None


def pack_items(
    sizes: np.ndarray, capacity: int, spare_steps: int | None = EXTRA_SEARCH_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items with sizes from 1 to ``capacity`` into bins.

    Returns:
        For each item, the index of the first item in its bin and its own offset within the bin.
    """
    bins = minimize_bins(np.bincount(sizes, minlength=capacity + 1), spare_steps)
    slot_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    items_per_bin = np.fromiter(map(len, bins), np.int64)
    first_slots = np.repeat(np.cumsum(items_per_bin) - items_per_bin, items_per_bin)
    offsets = np.cumsum(slot_sizes) - slot_sizes
    slot_to_item = np.empty(len(sizes), np.int64)
    slot_to_item[np.argsort(slot_sizes, kind="stable")] = np.argsort(
        sizes, kind="stable"
    )
    item_to_slot = np.argsort(slot_to_item)
    return (
        slot_to_item[first_slots][item_to_slot],
        (offsets - offsets[first_slots])[item_to_slot],
    )


def minimize_bins(
    counts: np.ndarray, spare_steps: int | None = EXTRA_SEARCH_STEPS
) -> list[list[int]]:
    """Pack ``counts[size]`` items of each size up to the capacity; return bins as lists of sizes.

    All items are always packed, in no more bins than best-fit decreasing uses. Opening a bin or
    examining a completion costs one step. The search takes at most ``spare_steps`` beyond those of
    a single descent, and stops early if no better packing remains. With None the search is
    unlimited and the result is optimal, but this can take exponential time.
    """
    counts, capacity = counts.copy(), len(counts) - 1
    best, branch = best_fit_decreasing(counts), []
    step_budget = (
        repeat(True)
        if spare_steps is None
        else repeat(True, 2 * len(best) + spare_steps)
    )
    best_fit_threshold = len(best) // 2

    def iter_completions() -> Iterator[list[int]]:
        available_space = (len(best) - 1 - len(branch)) * capacity
        return undominated_bins(
            counts, available_space - int(counts @ np.arange(capacity + 1)), step_budget
        )

    def push_level(level: _SearchLevel) -> None:
        np.subtract.at(counts, level.contents, 1)
        branch.append(level)

    while True:
        min_remaining_bins = lower_bound(counts)
        bound = len(branch) + min_remaining_bins
        if bound < len(best) and min_remaining_bins <= best_fit_threshold:
            candidate = [level.contents for level in branch] + best_fit_decreasing(
                counts
            )
            best, best_fit_threshold = (
                min(best, candidate, key=len),
                min_remaining_bins // 2,
            )
        if bound < len(best) and (contents := next(iter_completions(), None)):
            push_level(_SearchLevel(bound, contents))
            continue
        while branch:
            level = branch.pop()
            np.add.at(counts, level.contents, 1)
            if level.bound < len(best):
                untried = level.untried or islice(iter_completions(), 1, None)
                if contents := next(untried, None):
                    push_level(_SearchLevel(level.bound, contents, untried))
                    break
        else:
            return best


def best_fit_decreasing(counts: np.ndarray) -> list[list[int]]:
    """Place each item, largest first, into the fullest bin that can hold it."""
    capacity = len(counts) - 1
    bins_by_free_space = [[] for _ in counts]
    free_space_mask = 0
    for size in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        free_space, contents = capacity, []
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            contents = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        contents.append(size)
        bins_by_free_space[free_space - size].append(contents)
        free_space_mask |= 1 << (free_space - size)
    return list(chain.from_iterable(bins_by_free_space))


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count from the total item size plus unavoidable waste.

    Items over half the capacity cannot share a bin. The gaps they leave, up to any given size, can
    only be filled by items up to that size. Any space those items cannot cover is waste.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    gaps = sizes[: (capacity + 1) // 2]
    waste = np.cumsum(gaps * (counts[capacity - gaps] - counts[gaps])).max(initial=0)
    return -(-int(counts @ sizes + waste) // capacity)


def undominated_bins(
    counts: np.ndarray, max_waste: int, step_budget: Iterator[bool]
) -> Iterator[list[int]]:
    """Yield undominated bins with the largest item and at most ``max_waste``, fullest first.

    A completion is dominated if a possibly empty subset of its items could be swapped for one
    excluded item that is at least as large and still fits. There is always an optimal packing with
    no dominated completion. Among equally full bins, those with larger items come first. Iteration
    stops early if ``step_budget`` is exhausted.
    """
    if not next(step_budget, False):
        return
    available = counts.tolist()
    largest = int(np.flatnonzero(counts)[-1])
    available[largest] -= 1
    free_space = len(available) - 1 - largest
    if free_space == 0 or available[free_space]:
        yield [largest, free_space] if free_space else [largest]
        return
    sizes = [size for size in range(1, free_space + 1) if available[size]]
    reachable = _reachable_sums(sizes, available, free_space)
    available_mask = sum(1 << size for size in sizes)
    # A completion smaller than the largest item that fits is dominated by that item.
    for waste in range(min(max_waste, free_space - max(sizes, default=0)) + 1):
        for completion in _iter_subsets_with_sum(
            free_space - waste, len(sizes), sizes, available, reachable
        ):
            if not next(step_budget, False):
                return
            exhausted_mask = sum(
                1 << size
                for size, n in Counter(completion).items()
                if n == available[size]
            )
            if not _dominating_sizes(completion, waste) & (
                available_mask ^ exhausted_mask
            ):
                yield [largest, *completion]


def _reachable_sums(sizes: list[int], available: list[int], max_sum: int) -> list[int]:
    """Return a bitset of the reachable subset sums for each prefix of ``sizes``."""
    full_mask, reachable = (2 << max_sum) - 1, [1]
    for size in sizes:
        sums = reachable[-1]
        if sums != full_mask:
            for _ in range(min(available[size], max_sum // size)):
                sums |= (sums << size) & full_mask
        reachable.append(sums)
    return reachable


def _iter_subsets_with_sum(
    target: int,
    n_sizes: int,
    sizes: list[int],
    available: list[int],
    reachable: list[int],
) -> Iterator[list[int]]:
    """Yield multisets of the ``n_sizes`` smallest sizes that sum to ``target``.

    Branches with no solution are pruned using ``reachable``.
    """
    if target == 0:
        yield []
        return
    for index in reversed(range(n_sizes)):
        if not reachable[index + 1] >> target & 1:
            return
        size = sizes[index]
        for count in range(min(available[size], target // size), 0, -1):
            if reachable[index] >> (remainder := target - count * size) & 1:
                for subset in _iter_subsets_with_sum(
                    remainder, index, sizes, available, reachable
                ):
                    yield [size] * count + subset


def _dominating_sizes(completion: list[int], waste: int) -> int:
    """Return a bitset of the item sizes that dominate a subset of ``completion`` and still fit."""
    single_sizes = multi_item_sums = 0
    for size in completion:
        multi_item_sums |= (single_sizes | multi_item_sums) << size
        single_sizes |= 1 << size
    larger_sizes = 0
    for gain in range(1, waste + 1):
        larger_sizes |= (1 | single_sizes | multi_item_sums) << gain
    return multi_item_sums | larger_sizes
