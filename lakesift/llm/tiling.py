"""Greedy string tiling of a pair of texts with running Karp-Rabin matching.

See Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**61 - 1


class Tile(NamedTuple):
    """A run of tokens that a pattern and a text have in common."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[Hashable], text: Sequence[Hashable], min_match: int
) -> list[Tile]:
    """Find tiles of at least ``min_match`` tokens by repeatedly marking the longest common run of unmarked tokens.

    Tiles never overlap and may appear in any order in the text. Ties on length are broken by earliest position
    in the pattern, then in the text. The search length is halved on each pass, so long runs are marked
    without enumerating the many short matches inside them.
    """
    token_to_id = {token: token_id for token_id, token in enumerate(pattern, start=1)}
    # Zero is a sentinel for tokens that cannot match: already marked, or absent from the pattern.
    pattern_ids = [token_to_id[token] for token in pattern]
    text_ids = [token_to_id.get(token, 0) for token in text]
    tiles = []
    search_length = min(len(pattern_ids), len(text_ids))
    while search_length >= min_match:
        heap = sorted(_maximal_matches(pattern_ids, text_ids, search_length))
        while heap:
            neg_length, pattern_pos, text_pos = heapq.heappop(heap)
            unmarked = [
                bool(pattern_ids[pattern_pos + i] and text_ids[text_pos + i])
                for i in range(-neg_length)
            ]
            if all(unmarked):
                tiles.append(Tile(pattern_pos, text_pos, len(unmarked)))
                pattern_ids[pattern_pos : pattern_pos + len(unmarked)] = text_ids[
                    text_pos : text_pos + len(unmarked)
                ] = [0] * len(unmarked)
                continue
            for is_unmarked, run in groupby(unmarked):
                length = len(list(run))
                if is_unmarked and length >= search_length:
                    heapq.heappush(heap, (-length, pattern_pos, text_pos))
                pattern_pos, text_pos = pattern_pos + length, text_pos + length
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return sorted(tiles)


def _maximal_matches(
    pattern_ids: list[int], text_ids: list[int], search_length: int
) -> Iterator[tuple[int, int, int]]:
    starts_by_hash = defaultdict(list)
    for pattern_pos, window_hash in _rolling_hashes(pattern_ids, search_length):
        starts_by_hash[window_hash].append(pattern_pos)
    for text_pos, window_hash in (
        _rolling_hashes(text_ids, search_length) if starts_by_hash else ()
    ):
        for pattern_pos in starts_by_hash.get(window_hash, ()):
            if (
                pattern_pos
                and text_pos
                and pattern_ids[pattern_pos - 1]
                and pattern_ids[pattern_pos - 1] == text_ids[text_pos - 1]
            ):
                continue
            length = 0
            max_length = min(len(pattern_ids) - pattern_pos, len(text_ids) - text_pos)
            while (
                length < max_length
                and pattern_ids[pattern_pos + length]
                and pattern_ids[pattern_pos + length] == text_ids[text_pos + length]
            ):
                length += 1
            if length >= search_length:
                yield -length, pattern_pos, text_pos


def _rolling_hashes(token_ids: list[int], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of every window of ``width`` tokens that contains no zero sentinel."""
    outgoing_weight = pow(_HASH_BASE, width, _HASH_MODULUS)
    window_hash = 0
    run_length = 0
    for position, token_id in enumerate(token_ids):
        window_hash, run_length = (
            (window_hash * _HASH_BASE + token_id, run_length + 1)
            if token_id
            else (0, 0)
        )
        if run_length > width:
            window_hash -= token_ids[position - width] * outgoing_weight
        window_hash %= _HASH_MODULUS
        if run_length >= width:
            yield position - width + 1, window_hash
