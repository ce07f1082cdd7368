"""Plan how many sequences to fill with which document lengths.

The plan works on the histogram of lengths, whose size is the sequence length
and not the number of documents. Patterns of one to three lengths that fill a
sequence exactly are enumerated, their repeat counts are fitted to the
histogram by non-negative least squares and rounded down, and the lengths left
over are packed best-fit, longest first, on counts as well.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

Plan = list[tuple[tuple[int, ...], int]]


def full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Rows of three lengths, shortest first and 0 for none, that add up to a full sequence."""
    size = len(histogram) - 1
    there = histogram > 0
    there[0] = True
    first = np.flatnonzero(there[: size // 3 + 1])
    rows = []
    for a in first:
        b = np.arange(a, (size - a) // 2 + 1)
        c = size - a - b
        keep = there[b] & there[c] & ((b > 0) | (a == 0))
        rows.append(np.stack([np.full(keep.sum(), a), b[keep], c[keep]], axis=1))
    return np.concatenate(rows)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 16) -> np.ndarray:
    """Repeat counts x >= 0 of the patterns with small squared error against the histogram.

    Errors at long lengths weigh far more, because short documents that are left
    over still fit into gaps later. An active-set method: each round lets in the patterns
    that reduce the error most, no two of them sharing a length, solves for the
    active ones, and drops those whose count would be negative.
    """
    weight = (np.arange(len(histogram)) / (len(histogram) - 1)) ** 4
    target = histogram * weight
    active = np.zeros(0, int)
    solved, residual = np.zeros(0), target
    for _ in range(rounds):
        gain = (residual * weight)[patterns].sum(axis=1)
        gain[active] = 0
        order = np.argsort(-gain)[: 8 * len(histogram)]
        used, new = set(), []
        for p in order[gain[order] > 0.5]:
            lengths = set(patterns[p].tolist()) - {0}
            if not lengths & used:
                used |= lengths
                new.append(p)
        if not new:
            break
        active = np.concatenate([active, np.array(new)])
        while len(active):
            design = np.zeros((len(histogram), len(active)))
            for column in patterns[active].T:
                np.add.at(design, (column, np.arange(len(active))), weight[column])
            gram = design.T @ design
            gram[np.diag_indices_from(gram)] += 1e-7
            solved = np.linalg.solve(gram, design.T @ target)
            positive = solved > 1e-9
            if positive.all():
                break
            active = active[positive]
        residual = target - design @ solved if len(active) else target
    counts = np.zeros(len(patterns))
    counts[active] = solved[: len(active)]
    return counts


def best_fit(histogram: np.ndarray) -> Plan:
    """Best-fit packing, longest length first, of equal lengths in one go."""
    size = len(histogram) - 1
    open_by_space: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    spaces: list[int] = []

    def put(space: int, pattern: tuple[int, ...], count: int) -> None:
        if space not in open_by_space:
            open_by_space[space] = []
            insort(spaces, space)
        open_by_space[space].append((pattern, count))

    for length in range(size, 0, -1):
        left = int(histogram[length])
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                each = min(size // length, left)
                put(size - each * length, (length,) * each, left // each)
                left %= each
                continue
            space = spaces[at]
            pattern, count = open_by_space[space].pop()
            if not open_by_space[space]:
                del open_by_space[space], spaces[at]
            each = min(space // length, left)
            taken = min(count, left // each)
            if taken < count:
                put(space, pattern, count - taken)
            put(space - each * length, pattern + (length,) * each, taken)
            left -= each * taken
    return [group for groups in open_by_space.values() for group in groups]


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Patterns of lengths and how many sequences each fills; together they use up the histogram.

    ``histogram[n]`` counts the documents of n tokens; its last index is the
    sequence length.
    """
    left = histogram.astype(np.int64).copy()
    plan: Plan = []
    patterns = full_patterns(left)
    if len(patterns):
        counts = np.floor(fit_counts(patterns, left) + 1e-6).astype(np.int64)
        for p in np.argsort(-counts):
            if not counts[p]:
                break
            lengths, copies = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
            count = int(min(counts[p], (left[lengths] // copies).min()))
            if count:
                left[lengths] -= count * copies
                plan.append((tuple(int(n) for n in np.repeat(lengths, copies)), count))
    return plan + best_fit(left)
