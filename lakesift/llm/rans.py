"""Entropy-code a block of token ids with a static range asymmetric numeral system (rANS).

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Token ``i``
belongs to lane ``i % lanes``. Each lane has its own 64-bit state and all lanes share one stream of 32-bit words,
so each vectorized NumPy step processes one token per lane.
"""

import zlib
from typing import NamedTuple

import numpy as np

PRECISION = 20
LANES = 4096
STEPS_PER_CHECKPOINT = 256
_STATE_FLOOR = 2**31


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


class EncodedStream(NamedTuple):
    """A stream of encoded words and its checkpoints, each holding a stream offset and the states of all lanes."""

    words: np.ndarray
    offsets: np.ndarray
    states: np.ndarray


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalize positive counts to positive integer frequencies that sum to ``2**PRECISION``."""
    free_slots = 2**PRECISION - len(counts)
    if free_slots < 0:
        raise ValueError(f"At most {2**PRECISION} different ids can be coded.")
    cumulative = np.rint(np.cumsum(counts) / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    return np.diff(cumulative, prepend=0) + 1


class RansCoder:
    """rANS encoder and decoder for a fixed frequency table, which must be sorted by ascending token id."""

    def __init__(self, token_ids: np.ndarray, frequencies: np.ndarray):
        self.checksum = zlib.crc32(np.array([token_ids, frequencies], "<u4").tobytes())
        self.frequency, self.first_slot = np.zeros(
            (2, token_ids.max(initial=0) + 1), np.uint64
        )
        self.frequency[token_ids] = frequencies
        self.first_slot[token_ids] = np.cumsum(frequencies) - frequencies
        self.owner = np.repeat(
            token_ids.astype(np.min_scalar_type(len(self.frequency))), frequencies
        )

    def encode(self, ids: np.ndarray) -> EncodedStream:
        """Encode a non-empty block. Short blocks use fewer lanes, because each lane costs 8 bytes per checkpoint."""
        n_lanes = min(LANES, -(-len(ids) // STEPS_PER_CHECKPOINT))
        ids_by_step = np.pad(ids, (0, -len(ids) % n_lanes), mode="edge").reshape(
            -1, n_lanes
        )
        state = np.full(n_lanes, _STATE_FLOOR, np.uint64)
        emitted, checkpoints = [], []
        # rANS is last-in, first-out: encode in reverse so that decoding runs forwards.
        for step in reversed(range(len(ids_by_step))):
            tokens = ids_by_step[step].astype(np.intp)
            frequency = self.frequency.take(tokens)
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - PRECISION))
            emitted.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            state += state // frequency * (
                2**PRECISION - frequency
            ) + self.first_slot.take(tokens)
            if step % STEPS_PER_CHECKPOINT == 0:
                checkpoints.append(state.copy())
        emitted.reverse()
        offsets = np.cumsum([0, *map(len, emitted[:-1])])[::STEPS_PER_CHECKPOINT]
        return EncodedStream(
            np.concatenate(emitted),
            offsets.astype("<u8"),
            np.array(checkpoints[::-1], "<u8"),
        )

    def decode(
        self, stream: EncodedStream, n_tokens: int, start: int, stop: int
    ) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)`` of a block, beginning at the nearest preceding checkpoint."""
        n_lanes = stream.states.shape[1]
        stride = n_lanes * STEPS_PER_CHECKPOINT
        segments = [
            self._segment(stream, i, -(-n_tokens // n_lanes))
            for i in range(start // stride, -(-stop // stride))
        ]
        return np.concatenate(segments)[start % stride :][: stop - start]

    def _segment(
        self, stream: EncodedStream, checkpoint: int, n_steps: int
    ) -> np.ndarray:
        state = stream.states[checkpoint]
        position = int(stream.offsets[checkpoint])
        ids = np.empty(
            (
                min(STEPS_PER_CHECKPOINT, n_steps - checkpoint * STEPS_PER_CHECKPOINT),
                len(state),
            ),
            "<u4",
        )
        for step_ids in ids:
            slot = state & (2**PRECISION - 1)
            step_ids[:] = tokens = self.owner.take(slot.view(np.int64)).astype(np.intp)
            state = (
                self.frequency.take(tokens) * (state >> PRECISION)
                + slot
                - self.first_slot.take(tokens)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_FLOOR)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | stream.words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        expected = (
            stream.states[checkpoint + 1]
            if checkpoint + 1 < len(stream.states)
            else _STATE_FLOOR
        )
        if (state != expected).any():
            raise CorruptBlockError("Decoding did not arrive at the next checkpoint.")
        return ids.ravel()
