"""Plan bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large pieces into equal-count groups and round each length up to its group's maximum.
2. Solve a linear programme over these few sizes for the sequence count per configuration (Gilmore and Gomory, 1961).
3. Replace the rounded sizes with actual pieces, reclaiming the capacity lost to rounding.
4. Pack the small pieces, and those left over from the fractional part of the solution, with best-fit decreasing.

Sequences with the same piece lengths are planned as one batch, so time and memory depend on the capacity and the number
of groups, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# Candidate thresholds for small pieces, as fractions of the capacity. The best one depends on the length distribution.
SMALL_SHARES = (1 / 3, 1 / 4, 1 / 8)
# The solver stops once it is provably within this relative gap of the optimum. If it hits the iteration limit first,
# the plan still assigns every piece.
OPTIMALITY_GAP = 2e-4
MAX_ROUNDS_PER_SIZE = 10
EPSILON = 1e-9


class Slot(NamedTuple):
    """An assignment of the pieces of one length with ranks in ``[first_rank, end_rank)`` to consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class SequenceBatch(NamedTuple):
    """Sequences with an identical layout, given in ``contents`` as (length, pieces per sequence) pairs."""

    n_sequences: int
    contents: tuple[tuple[int, int], ...]


def plan_slots(histogram: np.ndarray, n_groups: int) -> list[Slot]:
    """Assign ``histogram[n]`` pieces of each length n to sequences of capacity ``len(histogram) - 1``."""
    capacity = len(histogram) - 1

    def build_plan(small_length: int) -> list[SequenceBatch]:
        sizes, demands = _linear_groups(histogram, n_groups, small_length)
        configurations = sorted(
            _optimize_configurations(sizes, demands, capacity),
            key=itemgetter(1),
            reverse=True,
        )
        unassigned = Counter(
            {
                length: int(histogram[length])
                for length in np.flatnonzero(histogram).tolist()
            }
        )
        return _best_fit_decreasing(
            _fill_configurations(configurations, unassigned, capacity, small_length),
            unassigned,
            capacity,
        )

    plans = (build_plan(int(capacity * fraction)) for fraction in SMALL_SHARES)
    return list(
        _generate_slots(
            min(plans, key=lambda batches: sum(batch.n_sequences for batch in batches))
        )
    )


def _linear_groups(
    histogram: np.ndarray, n_groups: int, small_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rounded sizes, descending, and their piece counts. Full-capacity pieces need no grouping."""
    lengths = np.arange(len(histogram) - 2, small_length, -1)
    lengths = lengths[histogram[lengths] > 0]
    if len(lengths) <= n_groups:
        return lengths, histogram[lengths]
    n_large = int(histogram[lengths].sum())
    starts = np.array([n_large * group // n_groups for group in range(n_groups)])
    size_idx, first_idx = np.unique(
        np.searchsorted(np.cumsum(histogram[lengths]), starts, "right"),
        return_index=True,
    )
    return lengths[size_idx], np.diff(starts[first_idx], append=n_large)


def _optimize_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield (integer sequence count, piece sizes) per configuration, using simplex with column generation."""
    if not len(sizes):
        return
    # Build the inverse with pivots only, because OpenBLAS's threaded factorisation can hang after a fork.
    basis = np.eye(len(sizes))
    inverse = np.eye(len(sizes))

    def pivot(leaving: int, entering: np.ndarray, direction: np.ndarray) -> None:
        pivot_row = inverse[leaving] / direction[leaving]
        inverse[:] -= direction[:, None] * pivot_row
        inverse[leaving], basis[:, leaving] = pivot_row, entering

    for exhausted_idx, configuration in _greedy_configurations(
        sizes, demands, capacity
    ):
        pivot(exhausted_idx, configuration, inverse @ configuration)
    # Perturb the demands so that ties between equal-count groups do not stall the simplex method.
    perturbed_demands = demands / demands.sum() + basis @ np.random.default_rng(
        0
    ).uniform(1e-9, 2e-9, len(sizes))
    solution = inverse @ perturbed_demands
    lower_bound = perturbed_demands @ sizes / capacity
    for _ in range(MAX_ROUNDS_PER_SIZE * len(sizes)):
        if solution.sum() <= lower_bound * (1 + OPTIMALITY_GAP) + 0.5 / demands.sum():
            break
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_problem(sizes, dual_prices, capacity)
        gains = candidates @ dual_prices - 1
        lower_bound = max(lower_bound, solution.sum() / (1 + gains.max()))
        min_gain = max(gains.max() / 16, EPSILON)
        while gains.max() > min_gain:
            entering, gain = candidates[gains.argmax()], gains.max()
            direction = inverse @ entering
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            pivot(leaving, entering, direction)
            solution -= direction * ratios[leaving]
            solution[leaving] = ratios[leaving]
            gains -= gain * (candidates @ inverse[leaving])
    for n_sequences, configuration in zip(inverse @ demands, basis.T, strict=True):
        if n_sequences + 1e-6 >= 1:
            yield int(n_sequences + 1e-6), np.repeat(
                sizes, configuration.astype(np.int64)
            ).tolist()


def _greedy_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Build an initial solution greedily, longest first, yielding (index of the exhausted size, configuration)."""
    remaining = demands.astype(np.float64)
    is_active = np.ones(len(sizes), bool)
    for configuration in np.zeros((len(sizes), len(sizes))):
        free_space = capacity
        while len(feasible := np.flatnonzero(is_active & (sizes <= free_space))):
            configuration[feasible[0]], free_space = divmod(
                free_space, sizes[feasible[0]]
            )
        repeats = np.divide(
            remaining,
            configuration,
            out=np.full(len(sizes), np.inf),
            where=configuration > 0,
        )
        remaining -= repeats.min() * configuration
        is_active[repeats.argmin()] = False
        yield repeats.argmin(), configuration


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using a single shared knapsack table."""
    # A size is dominated unless its dual price exceeds that of every smaller size.
    max_smaller_price = np.maximum.accumulate(np.append(dual_prices, 0)[::-1])[::-1][1:]
    undominated = np.flatnonzero(dual_prices > max_smaller_price)
    # Pad with -inf so that negative capacities wrap around to infeasible entries.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    best_item = np.full(capacity + 1, -1)
    step = sizes[undominated[-1]]
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        values = (
            best_value[capacities[:, None] - sizes[undominated]]
            + dual_prices[undominated]
        )
        best_value[capacities], best_item[capacities] = (
            values.max(axis=1),
            undominated[values.argmax(axis=1)],
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(best_item[capacities] >= 0)):
        selected = best_item[capacities[active]]
        configurations[active, selected] += 1
        capacities[active] -= sizes[selected]
    return configurations


def _fill_configurations(
    configurations: Iterable[tuple[int, list[int]]],
    unassigned: Counter,
    capacity: int,
    small_length: int,
) -> list[SequenceBatch]:
    """Fill each position in a configuration with the longest large piece that leaves space for the later positions.

    A piece from the position's own group always fits. If rounding slack admits a longer one, the shorter piece remains
    available for a later position, so the slack accumulates into entirely unused positions and sequences.
    """
    lengths = sorted(
        length for length in unassigned if small_length < length < capacity
    )
    batches = []
    for n_sequences, rounded_sizes in configurations:
        while n_sequences:
            selected, free_space = Counter(), capacity - sum(rounded_sizes)
            for size in rounded_sizes:
                free_space += size
                feasible = (
                    lengths[index]
                    for index in reversed(range(bisect_right(lengths, free_space)))
                )
                if length := next(
                    (
                        length
                        for length in feasible
                        if unassigned[length] > selected[length]
                    ),
                    0,
                ):
                    selected[length] += 1
                    free_space -= length
            batch_size = min(
                [
                    n_sequences,
                    *(
                        unassigned[length] // count
                        for length, count in selected.items()
                    ),
                ]
            )
            for length, count in selected.items():
                unassigned[length] -= batch_size * count
                if not unassigned[length]:
                    lengths.remove(length)
            batches.append(SequenceBatch(batch_size, tuple(selected.items())))
            n_sequences -= batch_size
    return batches


def _best_fit_decreasing(
    batches: list[SequenceBatch], unassigned: Counter, capacity: int
) -> list[SequenceBatch]:
    """Assign each piece, longest first, to the fullest sequence it fits in, opening a new sequence if needed."""
    by_free_space: dict[int, list[SequenceBatch]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_batch(batch: SequenceBatch, free_space: int) -> None:
        if batch.n_sequences:
            if not by_free_space[free_space]:
                insort(free_spaces, free_space)
            by_free_space[free_space].append(batch)

    for batch in batches:
        add_batch(
            batch,
            capacity
            - sum(length * per_sequence for length, per_sequence in batch.contents),
        )
    add_batch(SequenceBatch(unassigned.total(), ()), capacity)
    for length, n_remaining in sorted(unassigned.items(), reverse=True):
        while n_remaining:
            index = bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            batch = by_free_space[free_space].pop()
            if not by_free_space[free_space]:
                del free_spaces[index]
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(batch.n_sequences, n_remaining // per_sequence)
            add_batch(
                SequenceBatch(batch.n_sequences - n_filled, batch.contents), free_space
            )
            add_batch(
                SequenceBatch(n_filled, (*batch.contents, (length, per_sequence))),
                free_space - length * per_sequence,
            )
            n_remaining -= n_filled * per_sequence
    return [
        batch
        for free_space in free_spaces
        for batch in by_free_space[free_space]
        if batch.contents
    ]


def _generate_slots(batches: list[SequenceBatch]) -> Iterator[Slot]:
    next_rank: dict[int, int] = defaultdict(int)
    first_sequence = 0
    for batch in batches:
        offset = 0
        for length, per_sequence in batch.contents:
            first_rank = next_rank[length]
            next_rank[length] += batch.n_sequences * per_sequence
            yield Slot(
                length,
                first_rank,
                next_rank[length],
                first_sequence,
                per_sequence,
                offset,
            )
            offset += length * per_sequence
        first_sequence += batch.n_sequences
