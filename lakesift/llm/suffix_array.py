"""Blockwise suffix sorting within a single task, using a difference cover to break ties on long common prefixes.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only a sample of the suffixes
is ranked in advance: those whose position modulo ``PERIOD`` is in ``DIFFERENCE_COVER``. For any two positions,
some common offset smaller than ``PERIOD`` shifts both into the sample. Two suffixes that share their first
``PERIOD`` bytes can therefore be ordered by two sample ranks, however long their common prefix is.
"""

from collections.abc import Iterator

import numpy as np

PERIOD = 64
# Every remainder modulo PERIOD is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 1 << 16
WORD_BYTES = 8
_SAMPLES_PER_SPLITTER = 64


def sliding_uint64_view(data: bytes | memoryview) -> np.ndarray:
    """View each eight-byte sliding window as a big-endian uint64, which preserves lexicographic order."""
    return np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=(1,))


class _Ordering:
    """A sort order refined one key at a time. ``tied`` holds the indices of items with unresolved ties."""

    def __init__(self, items: np.ndarray):
        self.items = items.copy()
        self.starts_group = np.zeros(len(items) + 1, bool)
        self.starts_group[[0, -1]] = True
        self.tied = np.arange(len(items) if len(items) > 1 else 0)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group of tied items by ``keys`` and split the group where the keys differ."""
        group_ids = np.cumsum(self.starts_group[self.tied])
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[
            group_ids[1:][(keys[1:] != keys[:-1]) & (group_ids[1:] == group_ids[:-1])]
        ] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        by_group = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        target_indices = self.tied[to_sort]
        sorted_keys = keys[by_group]
        self.items[target_indices] = self.items[self.tied[by_group]]
        self.starts_group[target_indices[1:]] |= sorted_keys[1:] != sorted_keys[:-1]
        self.tied = self.tied[
            ~(self.starts_group[self.tied] & self.starts_group[self.tied + 1])
        ]

    def pivots(self, rng: np.random.Generator) -> np.ndarray:
        """Choose one random pivot per tied group and return it for each item in that group."""
        group_starts = np.flatnonzero(self.starts_group[self.tied])
        group_sizes = np.diff(group_starts, append=len(self.tied))
        return np.repeat(
            self.items[self.tied[group_starts + rng.integers(group_sizes)]], group_sizes
        )


class SuffixSorter:
    """Sorts and compares the suffixes of a single text."""

    def __init__(self, text: bytes):
        n_periods = len(text) // PERIOD + 2
        self._words = sliding_uint64_view(
            text.ljust((n_periods + 1) * PERIOD + WORD_BYTES, b"\0")
        )
        in_cover = np.isin(
            np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD,
            DIFFERENCE_COVER,
        )
        self._steps_to_sample = np.argmax(
            in_cover[:, None, :] & in_cover[None, :, :], axis=2
        )
        self._place_in_cover = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
        self._ranks = self._rank_sample(
            np.add.outer(np.arange(n_periods) * PERIOD, DIFFERENCE_COVER).ravel()
        )

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` as consecutive buckets, sorting one bucket at a time."""
        prefixes = self._word(positions)
        stride = max(1, bucket_size // _SAMPLES_PER_SPLITTER)
        splitters = np.unique(np.sort(prefixes[::stride])[:: bucket_size // stride])
        bucket_ids = np.searchsorted(splitters[1:], prefixes, side="right").astype(
            np.int32
        )
        rng = np.random.default_rng(0)
        for bucket in range(len(splitters)):
            ordering = self._sort_by_period(positions[bucket_ids == bucket])
            while len(ordering.tied):
                ordering.refine(
                    self._compare_tied(
                        ordering.items[ordering.tied], ordering.pivots(rng)
                    )
                )
            yield ordering.items

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, n_bytes: int
    ) -> np.ndarray:
        """Return the indices of suffix pairs whose first ``n_bytes`` match. ``n_bytes`` must be at least eight."""
        pair_indices = np.arange(len(left))
        for offset in [*range(n_bytes - WORD_BYTES, 0, -WORD_BYTES), 0]:
            is_match = self._words[left + offset] == self._words[right + offset]
            pair_indices = pair_indices[is_match]
            left = left[is_match]
            right = right[is_match]
        return pair_indices

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _sample_index(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._place_in_cover[positions % PERIOD]
        )

    def _sort_by_period(self, positions: np.ndarray) -> _Ordering:
        ordering = _Ordering(positions)
        for offset in range(0, PERIOD, WORD_BYTES):
            if len(ordering.tied):
                ordering.refine(self._word(ordering.items[ordering.tied] + offset))
        return ordering

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled position plus any multiple of ``PERIOD`` is also sampled.
        """
        ordering = self._sort_by_period(sample)
        ordering.items = self._sample_index(ordering.items)
        ranks = np.zeros(len(sample), np.int32)
        offset = len(DIFFERENCE_COVER)
        while True:
            ranks[ordering.items] = np.cumsum(ordering.starts_group[:-1])
            if not len(ordering.tied):
                return ranks
            next_indices = ordering.items[ordering.tied] + offset
            # Past the end of the sample, the shorter suffix sorts first.
            ordering.refine(
                np.where(
                    next_indices < len(sample),
                    ranks.take(next_indices, mode="clip"),
                    -next_indices,
                )
            )
            offset *= 2

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        steps = self._steps_to_sample[left % PERIOD, right % PERIOD]
        return np.sign(
            self._ranks[self._sample_index(left + steps)]
            - self._ranks[self._sample_index(right + steps)]
        )
