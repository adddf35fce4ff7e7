"""Vectorised BagMinHash (Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets", 2018).

Weights are discretised to integers. Each level ``1..weight`` of an element has its own Poisson process of rate 1,
whose points are assigned to random signature slots. Each slot keeps its earliest point. Two bags match in a slot
if and only if the earliest point of their union comes from a level they share, so the match probability equals
their weighted Jaccard similarity.

Levels are never enumerated. A single process represents a range of levels and is bisected only while its next
point is within the time limit, so the cost per element is logarithmic in its weight.
"""

import math
from collections.abc import Iterator

import numpy as np

from wiredesk.llm.texts import GOLDEN_GAMMA, mix64, concat_ranges

_EMPTY = np.iinfo(np.uint64).max
_HALF_WORD_BITS = np.uint64(32)

# Offsets added to a process's seed to derive independent random values.
_LOWER_SEED, _UPPER_SEED, _COIN, _WAIT, _FIRST_POINT = np.arange(1, 6, dtype=np.uint64)


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53)


def _find_active_levels(
    elements: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, seed and first arrival time of each level with a point within the time limit."""
    # The top of the hierarchy is pre-split into the level ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on.
    # Most elements only have the first range, which needs no bisection.
    seed = mix64(elements)
    time = _sample_exponential(seed)
    index = np.flatnonzero((time <= time_limits) & (weights > 0))
    active_levels = [(index, seed[index], time[index])]

    multi_level = np.flatnonzero(weights > 1)
    n_ranges = np.frexp(weights[multi_level] - 1)[1]
    index = np.repeat(multi_level, n_ranges)
    tier = concat_ranges(1, n_ranges)
    low = width = 1 << (tier - 1)
    seed = mix64(elements[index] + tier.view(np.uint64) * GOLDEN_GAMMA)
    time = _sample_exponential(seed) / width
    while len(index):
        is_active = (time <= time_limits[index]) & (low < weights[index])
        leaves = np.flatnonzero(is_active & (width == 1))
        to_split = np.flatnonzero(is_active & (width > 1))
        active_levels.append((index[leaves], seed[leaves], time[leaves]))

        # Assign the point to one half of the range, and sample a new waiting time for the other half.
        index = index[to_split]
        low = low[to_split]
        width = width[to_split] // 2
        seed = seed[to_split]
        time = time[to_split]
        in_lower = mix64(seed + _COIN).view(np.int64) < 0
        next_time = time + _sample_exponential(mix64(seed + _WAIT)) / width
        time = np.concatenate(
            [np.where(in_lower, time, next_time), np.where(in_lower, next_time, time)]
        )
        seed = mix64(np.concatenate([seed + _LOWER_SEED, seed + _UPPER_SEED]))
        index = np.tile(index, 2)
        low = np.concatenate([low, low + width])
        width = np.tile(width, 2)
    return [np.concatenate(column) for column in zip(*active_levels)]


def _generate_points(
    bag: np.ndarray, seed: np.ndarray, time: np.ndarray, time_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (bags, per-step times, per-step hashes) until every level exceeds its bag's time limit."""
    n_sampled = 0
    while len(bag):
        steps = np.arange(n_sampled, n_sampled + 1 + n_sampled // 2, dtype=np.uint64)
        hashes = mix64(seed + (_FIRST_POINT + steps * GOLDEN_GAMMA)[:, None])
        times = np.vstack([time, _sample_exponential(mix64(hashes))])
        for step in range(len(steps)):
            times[step + 1] += times[step]
        yield bag, times[:-1], hashes
        active = np.flatnonzero(times[-1] <= time_limits[bag])
        bag = bag[active]
        seed = seed[active]
        time = times[-1][active]
        n_sampled = n_sampled + len(steps)


def signatures(
    elements: np.ndarray, weights: np.ndarray, bags: np.ndarray, n_bags: int, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` 32-bit values per bag from each element's hash, weight and bag index.

    Points are sampled up to a time limit by which nearly every bag has filled all its slots. Incomplete bags are
    retried with a higher limit, so a signature is independent of both the limit and the other bags.
    """
    # Set the dtype explicitly: with the inferred one, ``minimum.at`` casts each point individually.
    slot_minima = np.full(n_bags * size, _EMPTY, np.uint64)
    time_limits = (
        size * (math.log(size) + 3) / np.maximum(np.bincount(bags, weights, n_bags), 1)
    )
    while len(elements):
        index, seed, time = _find_active_levels(elements, weights, time_limits[bags])
        for bag, times, hashes in _generate_points(
            bags[index], seed, time, time_limits
        ):
            slots = bag * size + (
                (hashes >> _HALF_WORD_BITS).view(np.int64) * size >> 32
            )
            # Positive floats sort like their bit patterns, so one minimum selects the earliest time and its hash.
            packed = times.astype(np.float32).view(np.uint32).astype(
                np.uint64
            ) << _HALF_WORD_BITS | hashes.astype(np.uint32)
            np.minimum.at(slot_minima, slots.ravel(), packed.ravel())
        incomplete = (slot_minima == _EMPTY).reshape(n_bags, size).any(axis=1)[bags]
        elements = elements[incomplete]
        weights = weights[incomplete]
        bags = bags[incomplete]
        time_limits = 2 * time_limits
    return slot_minima.astype(np.uint32).reshape(n_bags, size)
