"""Canonical length-limited Huffman codes for token ids, with batch encoding and decoding of documents."""

from functools import cached_property

import numpy as np

from barloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_integers,
)

# A codeword must fit in a 32-bit window, even when it starts up to seven bits into its first byte.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code lengths, limited to ``max_bits``, for symbols with the given ``counts``.

    Uses the package-merge algorithm. Each level merges the symbols with the packages (pairs) from the level
    below, in ascending weight order. The first ``2n - 2`` entries of the top level are expanded, and a
    symbol's code length is the number of levels at which it is selected.
    """
    num_symbols = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or num_symbols > 1 << max_bits:
        raise ValueError(
            f"max_bits must be enough for {num_symbols} ids, and at most {MAX_CODE_BITS}"
        )
    if num_symbols < 2:
        return np.ones(num_symbols, np.int32)
    order = np.argsort(counts, kind="stable")
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], packages])
        merged = np.argsort(weights, kind="stable")
        levels.append(merged < num_symbols)
        packages = weights[merged[: len(merged) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(num_symbols, np.int32)
    num_selected = 2 * num_symbols - 2
    for is_symbol in reversed(levels):
        num_selected_symbols = int(is_symbol[:num_selected].sum())
        lengths[order[:num_selected_symbols]] += 1
        num_selected = 2 * (num_selected - num_selected_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for ``ids`` with the given ``lengths``. Codewords ascend by length, then by id.

    Bits are packed most significant bit first, and every document is byte-aligned. A checkpoint is
    the bit offset of every ``block_ids``-th id, relative to the start of its document. Decoding can begin at
    any checkpoint.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, block_ids: int):
        order = np.lexsort((ids, lengths))
        self.block_ids = block_ids
        self._ids = ids[order].astype(np.int32)
        self._lengths = lengths[order].astype(np.uint8)
        self._longest = int(lengths.max(initial=1))
        self._table_rows = 1 << (self._longest - self._lengths.astype(np.int64))

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """Return the encoded bytes and the checkpoints of each document, both as ragged arrays."""
        codewords, lengths = self._by_id
        counts = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            byte_offsets[:-1] * 8 - unpadded_offsets[offsets[:-1]], counts
        )

        # Pack codewords that start in the same 32-bit word into 64 bits; the low half overflows into the next word.
        run_starts = run_offsets(bit_offsets >> 5)[:-1]
        packed = np.bitwise_or.reduceat(
            codewords[ids] >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        output_words = np.zeros(byte_offsets[-1] // 4 + 2, ">u4")
        output_words[bit_offsets[run_starts] >> 5] = packed >> 32
        output_words[(bit_offsets[run_starts] >> 5) + 1] |= packed.astype(np.uint32)

        block_counts = -(-counts // self.block_ids)
        checkpoints = bit_offsets[
            concat_ranges(offsets[:-1], block_counts, self.block_ids)
        ] - np.repeat(byte_offsets[:-1] * 8, block_counts)
        return (output_words.view(np.uint8), byte_offsets), (
            checkpoints,
            lengths_to_offsets(block_counts),
        )

    def decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Decode documents with ``counts`` ids each. Vectorized across blocks, with one table lookup per id."""
        block_counts = -(-counts // self.block_ids)
        bit_offsets = checkpoints + np.repeat(offsets[:-1] * 8, block_counts)
        remaining_counts = np.repeat(counts, block_counts) - concat_ranges(
            0, block_counts, self.block_ids
        )
        windows = sliding_integers(data, ">u4").astype(np.uint32)
        table_ids, table_lengths = self._by_prefix
        prefix_mask = (1 << self._longest) - 1
        decoded = np.empty(
            (min(self.block_ids, counts.max(initial=0)), len(bit_offsets)), np.int32
        )
        for row in decoded:
            prefix = (
                windows.take(bit_offsets >> 3, mode="clip")
                >> (32 - self._longest - (bit_offsets & 7))
            ) & prefix_mask
            table_ids.take(prefix, mode="clip", out=row)
            bit_offsets += table_lengths.take(prefix, mode="clip")
        return decoded.T[np.arange(len(decoded)) < remaining_counts[:, None]]

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """The encoding table: each id's codeword, left-aligned in 64 bits, and its length."""
        codewords = np.zeros(self._ids.max(initial=0) + 1, np.uint64)
        lengths = np.zeros(len(codewords), np.uint8)
        codewords[self._ids] = lengths_to_offsets(self._table_rows)[:-1].astype(
            np.uint64
        ) << (64 - self._longest)
        lengths[self._ids] = self._lengths
        return codewords, lengths

    @cached_property
    def _by_prefix(self) -> tuple[np.ndarray, np.ndarray]:
        """The decoding table: for each bit string of the maximum code length, the id and length of its first codeword."""
        return np.repeat(self._ids, self._table_rows), np.repeat(
            self._lengths, self._table_rows
        )
