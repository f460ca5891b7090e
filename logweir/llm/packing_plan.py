"""Bin packing on a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits into one bin. The LP minimizes the number of bins needed to
cover the demand for every length, allowing fractional configuration counts. Its size depends only on the
capacity, not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

BinConfiguration = tuple[int, ...]

# Maximum fraction of the demand for any length that one step covers.
_STEP = 0.25
# Covering all demand for a length multiplies its price by exp(-_DECAY).
_DECAY = 0.05
# Each pricing round is reused for all configurations with at least this fraction of the best value.
_NEAR_BEST = 0.98


def plan_bins(demand: dict[int, int], capacity: int) -> Counter[BinConfiguration]:
    """Return the bin count per configuration, such that the bins hold exactly `demand[length]` items of each length."""
    if not all(0 < length <= capacity for length in demand):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    bins, remaining = _round_cover(
        solve_fractional_cover(demand, capacity), demand, capacity
    )
    return pack_best_fit(bins, remaining, capacity)


def solve_fractional_cover(
    demand: dict[int, int], capacity: int
) -> dict[BinConfiguration, float]:
    """Solve the configuration LP approximately, using multiplicative weights.

    Each length has a price, initially the length itself. The highest-value configurations at these prices are
    added in small steps, and each step decays the prices of its lengths according to the fraction of their demand
    that it covers. Hard-to-pack lengths therefore become relatively expensive while other items are still
    available to pack with them. A length's price drops to zero once its demand is covered.
    """
    prices = [
        float(length) if demand.get(length) else 0.0 for length in range(capacity + 1)
    ]
    remaining = {
        length: float(count) for length, count in sorted(demand.items()) if count
    }
    cover: dict[BinConfiguration, float] = defaultdict(float)
    while remaining:
        best_values, best_configs = _solve_knapsacks(np.array(prices))
        min_value = _NEAR_BEST * best_values[capacity]
        for length in reversed(list(remaining)):
            lengths = (length, *best_configs[capacity - length])
            if sum(prices[item] for item in lengths) < min_value or not all(
                item in remaining for item in lengths
            ):
                continue
            item_counts = Counter(lengths)
            step = min(
                min(max(_STEP * demand[item], 1), remaining[item]) / count
                for item, count in item_counts.items()
            )
            cover[tuple(sorted(lengths, reverse=True))] += step
            for item, count in item_counts.items():
                remaining[item] -= step * count
                prices[item] *= math.exp(-_DECAY * step * count / demand[item])
                if remaining[item] <= 1e-9 * demand[item]:
                    del remaining[item]
                    prices[item] = 0.0
    return cover


def pack_best_fit(
    bins: Counter[BinConfiguration], demand: dict[int, int], capacity: int
) -> Counter[BinConfiguration]:
    """Add items to `bins` using best-fit decreasing. Identical bins are filled as a group."""
    bins_by_free_space: dict[int, list[tuple[BinConfiguration, int]]] = defaultdict(
        list
    )
    free_spaces: list[int] = []

    def add_bins(lengths: BinConfiguration, count: int) -> None:
        free_space = capacity - sum(lengths)
        if count:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((lengths, count))

    for lengths, count in [*bins.items(), ((), sum(demand.values()))]:
        add_bins(lengths, count)
    for length, remaining in sorted(demand.items(), reverse=True):
        while remaining:
            index = bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            lengths, count = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
            items_per_bin = min(free_space // length, remaining)
            n_filled = min(count, remaining // items_per_bin)
            add_bins(lengths, count - n_filled)
            add_bins(lengths + (length,) * items_per_bin, n_filled)
            remaining -= n_filled * items_per_bin
    packed: Counter[BinConfiguration] = Counter()
    for free_space in free_spaces:
        for lengths, count in bins_by_free_space[free_space]:
            packed[tuple(sorted(lengths, reverse=True))] += count
    del packed[()]
    return packed


def _solve_knapsacks(prices: np.ndarray) -> tuple[np.ndarray, list[BinConfiguration]]:
    """Solve the unbounded knapsack for every size up to the bin capacity, returning the best values and configurations."""
    best_values = np.zeros(len(prices))
    best_configs = [()]
    for size in range(1, len(prices)):
        totals = prices[size:0:-1] + best_values[:size]
        # Break ties in favour of the longest item, which saves short items for filling gaps.
        remainder = int(np.argmax(totals >= totals.max() - 1e-9))
        best_values[size] = totals[remainder]
        best_configs.append(
            (size - remainder, *best_configs[remainder])
            if prices[size - remainder]
            else best_configs[remainder]
        )
    return best_values, best_configs


def _round_cover(
    cover: dict[BinConfiguration, float], demand: dict[int, int], capacity: int
) -> tuple[Counter[BinConfiguration], Counter[int]]:
    """Round the fractional cover down, returning integer bin counts and the remaining demand.

    Configurations with below-average fill are dropped, since their items may fit better elsewhere.
    """
    bins, remaining = Counter(), Counter(demand)
    average_fill = sum(length * count for length, count in demand.items()) / max(
        sum(cover.values()), 1
    )
    for lengths, fractional_count in sorted(cover.items(), reverse=True):
        item_counts = Counter(lengths)
        count = min(
            math.floor(fractional_count + 1e-9),
            *(remaining[item] // per_bin for item, per_bin in item_counts.items()),
        )
        if count and sum(lengths) >= min(average_fill, capacity):
            bins[lengths] = count
            remaining.subtract(
                {item: count * per_bin for item, per_bin in item_counts.items()}
            )
    return bins, +remaining
