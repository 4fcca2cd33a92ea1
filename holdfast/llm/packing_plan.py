"""Histogram-based sequence packing: choose which chunk lengths to combine (Krell et al. 2021).

The cost depends only on the window size, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np

MAX_COMBINATIONS = 2_000_000

# Repeat counts are rounded to whole sequences, so a tighter tolerance would not help.
_TOLERANCE = 0.05
# Update the matrix in small row batches so that the temporary arrays stay in the CPU cache.
_ROW_BATCH_SIZE = 16

Pack = tuple[int, ...]


class PackPlacement(NamedTuple):
    """A pack, its repeat count, and the ``stride`` in tokens between the starts of its repeats."""

    pack: Pack
    repeats: int
    stride: int


def plan_packs(
    histogram: Mapping[int, int], window: int, depth: int = 3
) -> dict[Pack, int]:
    """Return the sequence count for each combination of lengths, with one slot per chunk.

    Repeat counts for combinations of up to ``depth`` lengths that exactly fill the window are
    solved by non-negative least squares. Chunks left after rounding are packed best-fit decreasing.
    """
    remaining = np.zeros(window + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    combinations = find_exact_combinations(remaining > 0, depth)
    repeats = solve_repeat_counts(combinations, remaining.astype(float))

    packs: Counter[Pack] = Counter()
    for pack_index in sorted(
        np.flatnonzero(repeats), key=lambda index: -repeats[index]
    ):
        pack = tuple(int(length) for length in combinations[pack_index] if length)
        max_repeats = min(
            remaining[length] // count for length, count in Counter(pack).items()
        )
        packs[pack] = int(min(round(repeats[pack_index]), max_repeats))
        np.subtract.at(remaining, list(pack), packs[pack])
    return dict(sorted((packs + pack_best_fit(remaining)).items(), reverse=True))


def compute_pack_layout(
    packs: Mapping[Pack, int], window: int, max_padding: float
) -> list[PackPlacement]:
    """Return the pack placements in descending order of pack length.

    Packs are padded to a full sequence while the cumulative padding ratio is at most
    ``max_padding``. The rest are concatenated without padding and may cross sequence boundaries.
    """
    layout, n_tokens, capacity = [], 0, 0
    for pack in sorted(packs, key=sum, reverse=True):
        n_tokens = n_tokens + packs[pack] * sum(pack)
        capacity = capacity + packs[pack] * window
        is_padded = capacity - n_tokens <= max_padding * capacity
        layout.append(
            PackPlacement(pack, packs[pack], window if is_padded else sum(pack))
        )
    return layout


def find_exact_combinations(has_length: np.ndarray, depth: int) -> np.ndarray:
    """Return all descending combinations of observed lengths that fill the window, zero-padded."""

    def search(remaining: int, slots: int, max_length: int) -> Iterator[Pack]:
        if remaining == 0:
            yield (0,) * slots
        elif slots:
            for length in range(
                min(remaining, max_length), (remaining - 1) // slots, -1
            ):
                if has_length[length]:
                    yield from (
                        (length, *rest)
                        for rest in search(remaining - length, slots - 1, length)
                    )

    window = len(has_length) - 1
    combinations = np.fromiter(
        islice(search(window, depth, window), MAX_COMBINATIONS + 1), (int, (depth,))
    )
    if len(combinations) > MAX_COMBINATIONS:
        raise ValueError(
            f"A window of {window} has too many combinations at depth {depth}"
        )
    return combinations


def solve_repeat_counts(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit the length histogram ``counts``.

    Uses the Lawson-Hanson active-set method. Each row of ``combinations`` encodes one column of
    the design matrix, so the matrix is never materialized.
    """
    lengths_by_slot = np.ascontiguousarray(combinations.T)
    active_set = _ActiveSet(combinations, len(counts))
    for _ in range(20 * len(counts) if len(combinations) else 0):
        residual = counts - active_set.usage()
        residual[0] = 0
        gains = sum(residual.take(lengths) for lengths in lengths_by_slot)
        best = int(gains.argmax())
        if gains[best] <= max(_TOLERANCE, 1e-9 * counts.max()) or not active_set.add(
            best, gains[best]
        ):
            break
    repeats = np.zeros(len(combinations))
    repeats[active_set.members] = active_set.repeats
    return repeats


class _ActiveSet:
    """The active combinations and their least-squares repeat counts, which are all positive.

    ``_root @ _root.T`` is the inverse of their Gram matrix. Updating it incrementally makes each
    insertion or removal quadratic rather than cubic in the size of the set.
    """

    def __init__(self, combinations: np.ndarray, n_lengths: int) -> None:
        self._combinations = combinations
        self._root = np.zeros((n_lengths, n_lengths))
        self.members = np.zeros(0, np.intp)
        self.repeats = np.zeros(0)

    def usage(self) -> np.ndarray:
        """Return the number of chunks of each length used by the current solution."""
        active = self._combinations[self.members]
        return np.bincount(
            active.ravel(), np.repeat(self.repeats, active.shape[1]), len(self._root)
        )

    def add(self, member: int, gain: float) -> bool:
        """Add a combination and drop members whose repeat counts would become negative.

        Return False if the combination is linearly dependent on the current members.
        """
        size = len(self.members)
        root = self._root[:size, :size]
        column = np.bincount(self._combinations[member], minlength=len(self._root))
        column[0] = 0
        dot_products = column[self._combinations[self.members]].sum(axis=1)
        projection = dot_products[dot_products > 0] @ root[dot_products > 0]
        schur_complement = column @ column - projection @ projection
        if schur_complement < 1e-9:
            return False
        direction = np.append(-(root @ projection), 1.0)
        self._root[size, :size] = 0
        self._root[: size + 1, size] = direction / np.sqrt(schur_complement)
        self.members, self.repeats = np.append(self.members, member), np.append(
            self.repeats, 0
        )

        optimum = self.repeats + direction * gain / schur_complement
        while len(negative := np.flatnonzero(optimum < 0)):
            steps = self.repeats[negative] / (
                self.repeats[negative] - optimum[negative]
            )
            self.repeats = np.maximum(
                0, self.repeats + steps.min() * (optimum - self.repeats)
            )
            optimum = self._drop(negative[steps.argmin()], optimum)
        self.repeats = optimum
        return True

    def _drop(self, index: int, optimum: np.ndarray) -> np.ndarray:
        """Remove one member using a Householder reflection and return the updated optimum."""
        size = len(self.members)
        root = self._root[:size, :size]
        reflector = root[index].copy()
        inverse_column = root @ reflector
        optimum = optimum - inverse_column * optimum[index] / inverse_column[index]
        norm = np.copysign(np.linalg.norm(reflector), reflector[-1])
        reflector[-1] += norm
        coefficients = (inverse_column + norm * root[:, -1]) * (
            2 / (reflector @ reflector)
        )
        for start in range(0, size, _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            root[rows] -= coefficients[rows, None] * reflector
        for values in (root, self.members, self.repeats, optimum):
            values[index] = values[-1]
        self.members, self.repeats = self.members[:-1], self.repeats[:-1]
        return optimum[:-1]


def pack_best_fit(counts: np.ndarray) -> Counter[Pack]:
    """Run best-fit decreasing bin packing on a histogram, filling identical bins in bulk."""
    window = len(counts) - 1
    bins_by_space: list[list[tuple[Pack, int]]] = [[] for _ in counts]
    bins_by_space[window].append(((), int(counts.sum())))
    for length in range(window, 0, -1):
        remaining = int(counts[length])
        while remaining:
            space = next(
                space for space in range(length, window + 1) if bins_by_space[space]
            )
            pack, n_bins = bins_by_space[space].pop()
            per_bin = min(space // length, remaining)
            n_filled = min(n_bins, remaining // per_bin)
            bins_by_space[space - per_bin * length].append(
                (pack + (length,) * per_bin, n_filled)
            )
            if n_filled < n_bins:
                bins_by_space[space].append((pack, n_bins - n_filled))
            remaining -= per_bin * n_filled
    packs: Counter[Pack] = Counter()
    for space in range(window):
        for pack, n_bins in bins_by_space[space]:
            packs[pack] += n_bins
    return packs
