"""Cached tokenization that encodes each distinct word once instead of at every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import byte_strings, from_strings, to_binary

# Pre-tokenization regex used by the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A task clears its piece cache once it exceeds this size.
CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120
_LAST_WHITE_SPACE = 0x3000


def _may_end_white_space() -> np.ndarray:
    """Build a lookup table of whether UTF-8 text may end in whitespace, indexed by its last two bytes."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code_point).encode()
        for code_point in range(_LAST_WHITE_SPACE + 1)
        if chr(code_point).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


class PieceEncoder:
    """Encodes texts piece by piece, calling ``encode_uncached`` only for cache misses.

    Texts are split only where ``SPLIT_PATTERN`` splits them regardless of context: before a space or
    newline that follows a non-whitespace character, and before a comma or full stop that follows a
    letter. The token ids therefore match those from encoding the whole text. ``encode_uncached``
    returns each piece's ids as packed 32-bit integers.
    """

    def __init__(self, encode_uncached: Callable[[list[str]], list[bytes]]):
        self._encode_new = encode_uncached
        self._after_space = _may_end_white_space()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        data, offsets = from_strings(texts)
        boundaries = self._cuts(data, offsets)
        pieces = to_binary(data, boundaries).dictionary_encode()
        ids, id_offsets = from_strings(
            self._look_up(byte_strings(pieces.dictionary)).take(pieces.indices)
        )
        return ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        previous, current = data[:-1], data[1:]
        is_boundary[1:-1] = (
            ((current == ord(",")) | (current == ord(".")))
            & (previous >= ord("a"))
            & (previous <= ord("z"))
        )
        spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
        is_boundary[spaces + 2] = ~self._after_space[data[spaces], data[spaces + 1]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: list[bytes]) -> pa.Array:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        if misses := [piece for piece in pieces if piece not in cache]:
            encoded = self._encode_new(
                [piece.decode(errors="replace") for piece in misses]
            )
            cache.update(zip(misses, encoded, strict=True))
            self._known_bytes += (
                sum(map(len, misses))
                + sum(map(len, encoded))
                + _BYTES_PER_ENTRY * len(misses)
            )
        return pa.array(list(map(cache.__getitem__, pieces)), pa.binary())
