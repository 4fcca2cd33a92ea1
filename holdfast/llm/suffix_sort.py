"""Sort selected suffixes of a text using a difference cover (Kärkkäinen 2007).

Any two positions can be shifted by the same small offset so that both fall in the cover sample.
Once the sampled suffixes are ranked, two suffixes with the same first ``COVER_PERIOD`` bytes can be
ordered with a single rank comparison, regardless of the length of their common prefix.
"""

import numpy as np

COVER_PERIOD = 32
# Every residue modulo COVER_PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

# Maps each distance to a cover element a where (a + distance) % COVER_PERIOD is also in the cover.
_COVER_OFFSET_BY_DISTANCE = np.array(
    [
        next(
            a
            for a in DIFFERENCE_COVER
            if (a + distance) % COVER_PERIOD in DIFFERENCE_COVER
        )
        for distance in range(COVER_PERIOD)
    ]
)


def suffix_prefixes(text: np.ndarray, length: int) -> np.ndarray:
    """Return a zero-padded view of the first ``length`` bytes of every suffix."""
    padded = np.concatenate([text, np.zeros(length, np.uint8)])
    return np.ndarray(len(text), f"S{length}", padded, strides=(1,))


class SuffixSorter:
    """Ranks the cover sample of a text once, then sorts any bucket of its suffixes."""

    def __init__(self, text: np.ndarray) -> None:
        self._size = len(text)
        self._heads = suffix_prefixes(text, COVER_PERIOD)
        self._ranks = np.zeros(self._size, np.int32)
        self._rank_sample()

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Return the positions sorted by their suffixes.

        Prefix ties are resolved by a quicksort that partitions all tied groups at once.
        """
        order = _PartialOrder(positions, self._heads[positions])
        while len(order.tied):
            suffixes = order.suffixes[order.tied]
            group_starts, group_sizes = order.groups()
            pivots = order.suffixes[group_starts + group_sizes // 2]
            shift = (
                _COVER_OFFSET_BY_DISTANCE[(pivots - suffixes) % COVER_PERIOD] - suffixes
            ) % COVER_PERIOD
            order.refine(
                np.sign(self._rank(suffixes + shift) - self._rank(pivots + shift))
            )
        return order.suffixes

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling. Steps are multiples of the period to stay in it."""
        sample = (
            np.arange(0, self._size, COVER_PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        sample = sample[sample < self._size]
        order = _PartialOrder(sample, self._heads[sample])
        self._ranks[order.suffixes] = np.cumsum(order.opens_group)
        step = COVER_PERIOD
        while len(order.tied):
            order.refine(self._rank(order.suffixes[order.tied] + step))
            self._ranks[order.suffixes] = np.cumsum(order.opens_group)
            step *= 2

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return sample ranks, which are negative past the end so shorter suffixes sort first."""
        ranks = self._ranks.take(positions, mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)


class _PartialOrder:
    """Suffixes arranged in sorted groups; ``tied`` holds the indices in groups of two or more."""

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        self.suffixes = suffixes[order]
        self.opens_group = np.ones(len(keys), bool)
        self.tied = np.arange(len(keys))
        self._split(keys[1:] != keys[:-1])

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the group start index and group size for each tied suffix."""
        starts = np.flatnonzero(self.opens_group[self.tied])
        sizes = np.diff(starts, append=len(self.tied))
        return np.repeat(self.tied[starts], sizes), np.repeat(sizes, sizes)

    def refine(self, keys: np.ndarray) -> None:
        """Sort and split each group by ``keys``, which holds one 32-bit key per tied suffix."""
        keys = (np.cumsum(self.opens_group[self.tied], dtype=np.int64) << 32) + keys
        order = np.argsort(keys, kind="stable")
        self.suffixes[self.tied] = self.suffixes[self.tied[order]]
        self._split(np.diff(keys[order]) != 0)

    def _split(self, differs_from_previous: np.ndarray) -> None:
        self.opens_group[self.tied[1:]] = differs_from_previous
        is_group_start = self.opens_group[self.tied]
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]
