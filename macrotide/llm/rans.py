"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i % n_lanes``. All lanes advance in one vectorized NumPy operation and
share a single stream of 32-bit words. Decoding starts from the encoder's final lane states.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
WORD_BITS = 32
STATE_LOWER_BOUND = 2**31

# Each lane stores eight bytes of state, about 1% overhead at this many token ids per lane.
SYMBOLS_PER_LANE = 512


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol ``frequencies``, normalized to sum to ``2**SCALE_BITS``."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts, giving every observed symbol a frequency of at least one."""
        free_slots = 2**SCALE_BITS - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"at most {2**SCALE_BITS} different symbols can be coded")
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += 2**SCALE_BITS - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a non-empty block, returning the final lane states and the word stream."""
        n_lanes = math.ceil(len(symbols) / SYMBOLS_PER_LANE)
        states = np.full(n_lanes, STATE_LOWER_BOUND, np.uint64)
        words = []
        for start in reversed(range(0, len(symbols), n_lanes)):
            lane_symbols = symbols[start : start + n_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self.frequencies[lane_symbols]
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            renorm_lanes = np.flatnonzero(
                state >= frequency * (STATE_LOWER_BOUND >> SCALE_BITS << WORD_BITS)
            )
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << SCALE_BITS) + remainder + self._starts[lane_symbols]
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols. All words must be consumed, and every lane must end at ``STATE_LOWER_BOUND``."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, np.uint32)
        offset = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & (2**SCALE_BITS - 1)
            lane_symbols = self._symbol_at[slot.view(np.int64)].astype(np.intp)
            symbols[start : start + len(lane_symbols)] = lane_symbols
            state[:] = (
                self.frequencies[lane_symbols] * (state >> SCALE_BITS)
                + slot
                - self._starts[lane_symbols]
            )
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << WORD_BITS
                | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if offset != len(words) or (states != STATE_LOWER_BOUND).any():
            raise ValueError("the block does not decode with this frequency table")
        return symbols

    @functools.cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @functools.cached_property
    def _symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.intp))
