"""Fixed-size sketches sampled from the CGK random-walk embedding of edit distance into Hamming distance.

Based on Chakraborty, Goldenberg and Koucky (STOC 2016). At each step a walk emits its current character,
then advances or stays according to a random bit for that step and character. All texts share these
bits, so two walks misaligned by an edit quickly resynchronize and emit the same output again.

The output is about twice as long as the text and is never materialized. Each sample slot is a reservoir
of size one, which step ``t`` overwrites with probability ``1 / t``, also using shared randomness. Each slot
therefore holds a uniformly sampled step of the walk, and walks of similar length mostly sample the same steps.
"""

from collections import defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa

from barloom.llm import arrays

_NUM_MOVE_TABLES = 512
_STEPS_PER_CHECK = 256
# With fewer active walks than this, a plain loop is faster than vectorized operations.
_FEW_WALKS_THRESHOLD = 24


class EditSketcher:
    """Builds edit-distance sketches by sampling ``slots`` four-bit values from each of ``walks`` independent walks."""

    def __init__(self, walks: int, slots: int, seed: int):
        self._walks = walks
        self._slots = slots
        self._seed = seed
        self._moves = np.random.default_rng(seed).integers(
            0, 2, (_NUM_MOVE_TABLES, 256), np.uint8
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return one row of ``walks * slots`` four-bit values per text, all zeros for an empty or null text."""
        symbols = self._symbols(texts)
        return np.hstack(
            [self._sample(symbols, walk_index) for walk_index in range(self._walks)]
        )

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        """Lookup table from code point to byte: ASCII maps to itself and all other code points are hashed."""
        non_ascii = np.random.default_rng(0).integers(128, 256, 0x110000, np.uint8)
        return np.append(np.arange(128, dtype=np.uint8), non_ascii)

    def _symbols(self, texts: pa.Array) -> arrays.Ragged:
        def encode_symbols(raw: bytes) -> bytes:
            code_points = np.frombuffer(
                raw.decode(errors="replace").encode("utf-32-le"), "<u4"
            )
            return self._symbol_of.take(code_points).tobytes()

        encoded = [
            raw if raw.isascii() else encode_symbols(raw)
            for raw in arrays.byte_strings(texts.fill_null(""))
        ]
        return arrays.Ragged(
            np.frombuffer(b"".join(encoded), np.uint8),
            arrays.lengths_to_offsets(list(map(len, encoded))),
        )

    def _sample(self, symbols: arrays.Ragged, walk_index: int) -> np.ndarray:
        """Run one walk over all texts in lockstep, sampling at each step where a slot is overwritten."""
        sample = np.zeros((self._slots, len(symbols.lengths)), np.uint8)
        rows = np.flatnonzero(symbols.lengths)
        positions, ends = symbols.offsets[rows], symbols.offsets[rows + 1]
        rng = np.random.default_rng([self._seed, walk_index])
        moves = list(self._moves.astype(np.int64))
        step = 1
        slots_by_step = defaultdict(list, {1: list(range(self._slots))})
        while len(rows):
            for slot in slots_by_step.pop(step, ()):
                sample[slot, rows] = (
                    np.frombuffer(rng.bytes(256), np.uint8).take(
                        symbols.values.take(positions)
                    )
                    & 15
                )
                slots_by_step[int(step / (1 - rng.random())) + 1].append(slot)
            table_ids = rng.integers(
                0, _NUM_MOVE_TABLES, min(min(slots_by_step) - step, _STEPS_PER_CHECK)
            ).tolist()
            if len(rows) < _FEW_WALKS_THRESHOLD:
                positions += [
                    self._distance(
                        symbols.values[start : start + len(table_ids)], table_ids
                    )
                    for start in positions
                ]
            else:
                for table_id in table_ids:
                    positions += moves[table_id].take(
                        symbols.values.take(positions, mode="clip")
                    )
            step += len(table_ids)
            if not (is_active := positions < ends).all():
                rows, positions, ends = (
                    rows[is_active],
                    positions[is_active],
                    ends[is_active],
                )
        return sample.T

    @cached_property
    def _move_bytes(self) -> list[bytes]:
        return [row.tobytes() for row in self._moves]

    def _distance(self, lookahead: np.ndarray, table_ids: list[int]) -> int:
        """Return how many positions a single walk advances, using one move table per step."""
        moves = self._move_bytes
        text = lookahead.tobytes().ljust(len(table_ids))
        position = 0
        for table_id in table_ids:
            position += moves[table_id][text[position]]
        return position
