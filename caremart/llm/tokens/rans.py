"""Static range asymmetric numeral systems (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol i is assigned to lane i mod n. The lanes share one stream of 32-bit words and advance in
lockstep, so each rANS step takes only a few vectorized operations.
"""

from __future__ import annotations

import zlib
from functools import cached_property

import numpy as np

SCALE_BITS = 20

_SCALE = np.uint64(SCALE_BITS)
_SLOT_MASK = np.uint64((1 << SCALE_BITS) - 1)
_WORD_BITS = np.uint64(32)
# Renormalization keeps each state in [2^31, 2^63).
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_HEADROOM = np.uint64(63 - SCALE_BITS)
_SYMBOLS_PER_LANE = 512


class CorruptBlockError(ValueError):
    """Raised when stored token ids fail checksum validation or cannot be decoded."""


class FrequencyTable:
    """Symbol frequencies for rANS coding, normalized to sum to 2^20."""

    def __init__(self, frequencies: np.ndarray) -> None:
        if frequencies.sum() != 1 << SCALE_BITS:
            raise CorruptBlockError("The frequencies do not fill the code space")
        self.frequencies = frequencies.astype(np.uint64)
        self.cumulative = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize raw counts, giving every observed symbol a nonzero frequency."""
        free_slots = (1 << SCALE_BITS) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"At most 2^{SCALE_BITS} distinct symbols can be coded")
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> FrequencyTable:
        return cls(np.frombuffer(serialized, "<u4"))

    def to_bytes(self) -> bytes:
        return self.frequencies.astype("<u4").tobytes()

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.to_bytes())

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols into final lane states, which initialize the decoder, and a word stream."""
        n_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _STATE_LOWER_BOUND)
        emitted = [np.zeros(0, np.uint32)]
        for start in reversed(range(0, len(symbols), n_lanes)):
            step_symbols = symbols[start : start + n_lanes].astype(np.intp)
            frequency = self.frequencies.take(step_symbols)
            state = states[: len(step_symbols)]
            if not frequency.all():
                raise ValueError("A symbol does not occur in the frequency table")
            renorm_lanes = np.flatnonzero(state >> _HEADROOM >= frequency)
            emitted.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << _SCALE) + remainder + self.cumulative.take(step_symbols)
            )
        return states, np.concatenate(emitted[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode `count` symbols from the lane states and word stream returned by `encode`."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, "<u4")
        n_read = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & _SLOT_MASK
            step_symbols = self._symbol_of_slot.take(slot.view(np.int64)).astype(
                np.intp
            )
            symbols[start : start + len(state)] = step_symbols
            state[:] = self.frequencies.take(step_symbols) * (state >> _SCALE) + slot
            state -= self.cumulative.take(step_symbols)
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if n_read + len(renorm_lanes) > len(words):
                raise CorruptBlockError("The stream of words ends too early")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[n_read : n_read + len(renorm_lanes)]
            )
            n_read += len(renorm_lanes)
        if n_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptBlockError("The lanes do not return to their first state")
        return symbols
