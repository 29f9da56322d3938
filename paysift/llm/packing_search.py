"""Operators of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Pieces of equal length are interchangeable, so a packing is stored as a bin count for each pattern of
lengths. Its size depends on the capacity, not on the number of documents.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from random import Random

Pattern = tuple[int, ...]
Packing = Counter[Pattern]

_MAX_INJECTED = 32
_MAX_DISSOLVED = 32
_MUTATION_RATE = 0.5
_SKIP_RATE = 0.1


def fitness(packing: Packing) -> tuple[int, int]:
    """Score a packing by bin count, breaking ties in favour of concentrated free space. Lower is better."""
    return packing.total(), -sum(
        n_bins * sum(pattern) ** 2 for pattern, n_bins in packing.items()
    )


def lower_bound(length_counts: Counter[int], capacity: int) -> int:
    """Return a lower bound on the number of bins required."""
    total_tokens = sum(length * count for length, count in length_counts.items())
    return max(
        -(-total_tokens // capacity),
        sum(count for length, count in length_counts.items() if 2 * length > capacity),
    )


def best_fit(packing: Packing, unassigned: Counter[int], capacity: int) -> Packing:
    """Add unassigned pieces using best-fit decreasing: longest first, each to the fullest bin it fits in."""
    bins_by_free_space = defaultdict(list)
    for pattern, n_bins in packing.items():
        bins_by_free_space[capacity - sum(pattern)].append((pattern, n_bins))
    free_space_mask = sum(1 << free_space for free_space in bins_by_free_space)
    for length, remaining in sorted(unassigned.items(), reverse=True):
        while remaining:
            free_space, pattern, n_bins = capacity, (), remaining
            if candidate_mask := free_space_mask >> length:
                free_space = (
                    length + (candidate_mask & -candidate_mask).bit_length() - 1
                )
                pattern, n_bins = bins_by_free_space[free_space].pop()
            copies = min(free_space // length, remaining)
            n_used = min(n_bins, remaining // copies)
            if pattern and n_used < n_bins:
                bins_by_free_space[free_space].append((pattern, n_bins - n_used))
            if not bins_by_free_space[free_space]:
                free_space_mask &= ~(1 << free_space)
            bins_by_free_space[free_space - copies * length].append(
                (pattern + (length,) * copies, n_used)
            )
            free_space_mask |= 1 << (free_space - copies * length)
            remaining -= n_used * copies
    result = Counter()
    for bins in bins_by_free_space.values():
        for pattern, n_bins in bins:
            result[tuple(sorted(pattern, reverse=True))] += n_bins
    return result


def tight_fill(length_counts: Counter[int], capacity: int, rng: Random) -> Packing:
    """Pack greedily, starting each bin with the longest remaining piece and filling it by randomised subset sum."""
    remaining = Counter(length_counts)
    packing = Counter()
    available_lengths = sorted(remaining)
    while available_lengths:
        longest = available_lengths[-1]
        remaining[longest] -= 1
        pattern = (
            longest,
            *_solve_subset_sum(available_lengths, remaining, capacity - longest, rng),
        )
        remaining[longest] += 1
        copies_by_length = Counter(pattern)
        n_bins = min(
            remaining[length] // copies for length, copies in copies_by_length.items()
        )
        packing[pattern] += n_bins
        for length, copies in copies_by_length.items():
            remaining[length] -= n_bins * copies
            if not remaining[length]:
                available_lengths.remove(length)
    return packing


def crossover(
    recipient: Packing, donor: Packing, capacity: int, rng: Random
) -> Packing:
    """Inject well-filled ``donor`` bins, remove ``recipient`` bins with duplicate pieces, and repack displaced pieces."""
    fullest_patterns = sorted(donor, key=sum, reverse=True)[: (len(donor) + 1) // 2]
    selected = rng.sample(
        fullest_patterns, rng.randint(1, min(_MAX_INJECTED, len(fullest_patterns)))
    )
    injected = Counter({pattern: donor[pattern] for pattern in selected})
    duplicates = _count_piece_lengths(injected)
    child, displaced = Counter(recipient), Counter()
    for pattern in sorted(
        (p for p in recipient if not duplicates.keys().isdisjoint(p)), key=sum
    ):
        copies_by_length = Counter(pattern)
        n_bins = min(
            recipient[pattern],
            max(
                -(-duplicates[length] // copies)
                for length, copies in copies_by_length.items()
            ),
        )
        child[pattern] -= n_bins
        for length, copies in copies_by_length.items():
            n_removed = min(duplicates[length], n_bins * copies)
            duplicates[length] -= n_removed
            displaced[length] += n_bins * copies - n_removed
    return best_fit(child + injected, displaced, capacity)


def mutate(packing: Packing, capacity: int, rng: Random) -> Packing:
    """Remove some of the least-filled patterns and some random ones, then repack their pieces with :func:`tight_fill`."""
    patterns = sorted(packing, key=sum)
    max_sample_size = min(_MAX_DISSOLVED, len(patterns))
    selected = [
        *patterns[: rng.randint(1, max_sample_size)],
        *rng.sample(patterns, rng.randint(1, max_sample_size)),
    ]
    removed_bins = Counter({pattern: packing[pattern] for pattern in selected})
    return (
        packing
        - removed_bins
        + tight_fill(_count_piece_lengths(removed_bins), capacity, rng)
    )


def init_population(
    length_counts: Counter[int], capacity: int, size: int, rng: Random
) -> list[Packing]:
    """Create a population of random tight packings plus a best-fit decreasing baseline, so the result is never worse."""
    return [
        best_fit(Counter(), length_counts, capacity),
        *(tight_fill(length_counts, capacity, rng) for _ in range(size - 1)),
    ]


def evolve(
    population: list[Packing], capacity: int, size: int, generations: int, rng: Random
) -> list[Packing]:
    """Evolve the population and return up to ``size`` packings, deduplicated by fitness and sorted best first."""
    by_fitness = {fitness(packing): packing for packing in population}
    for _ in range(generations):
        by_fitness = dict(sorted(by_fitness.items())[:size])
        parents = list(by_fitness.values())
        for _ in range(size // 2):
            recipient = parents[
                min(rng.randrange(len(parents)), rng.randrange(len(parents)))
            ]
            child = crossover(recipient, rng.choice(parents), capacity, rng)
            if rng.random() < _MUTATION_RATE:
                child = mutate(child, capacity, rng)
            by_fitness.setdefault(fitness(child), child)
    return [by_fitness[score] for score in sorted(by_fitness)[:size]]


def _count_piece_lengths(packing: Packing) -> Counter[int]:
    length_counts = Counter()
    for pattern, n_bins in packing.items():
        for length in pattern:
            length_counts[length] += n_bins
    return length_counts


def _solve_subset_sum(
    available_lengths: list[int], remaining: Counter[int], target: int, rng: Random
) -> list[int]:
    """Approximate subset sum with a bitset: try lengths longest first, skip some at random, and stop at an exact match."""
    reachable, steps = 1, []
    for length in reversed(
        available_lengths[: bisect_right(available_lengths, target)]
    ):
        if reachable >> target:
            break
        if rng.random() >= _SKIP_RATE:
            for _ in range(min(remaining[length], target // length)):
                steps.append((length, reachable))
                reachable |= (reachable << length) & ((2 << target) - 1)
    total, subset = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            subset.append(length)
            total -= length
    return subset[::-1]
