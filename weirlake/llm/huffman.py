"""Canonical length-limited Huffman coding of token ids, in independently decodable blocks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from weirlake.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

IDS_PER_BLOCK = 256
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths up to `max_bits` using package-merge (Larmore and Hirschberg, JACM 1990)."""
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(counts)} different ids"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    packages = np.zeros(0, np.int64)
    leaves_by_level = []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], packages])
        weight_order = np.argsort(weights, kind="stable")
        leaves_by_level.append(weight_order < len(counts))
        packages = (
            weights[weight_order[: len(weights) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        )
    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaves_by_level):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[order[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalHuffmanCode:
    """A Huffman code defined by its code lengths. Codewords are assigned in ascending order of length, then id."""

    ids: np.ndarray
    lengths: np.ndarray

    def encode(self, rows: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return each row's codewords packed into bytes (MSB first) and the starting bit offset of each block."""
        codewords, code_lengths = (table.take(rows.values) for table in self._by_id)
        bit_offsets = lengths_to_offsets(code_lengths)
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[rows.offsets]) + 7) // 8)
        block_counts = (rows.lengths + IDS_PER_BLOCK - 1) // IDS_PER_BLOCK
        row_starts = np.repeat(rows.offsets[:-1], block_counts)
        checkpoints = (
            bit_offsets[row_starts + IDS_PER_BLOCK * concat_ranges(0, block_counts)]
            - bit_offsets[row_starts]
        )
        bit_offsets = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[rows.offsets[:-1]], rows.lengths
        )
        # Accumulate the codewords starting in each 32-bit output word, using 64 bits to hold overflow into the next.
        accumulators = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            accumulators,
            bit_offsets >> 5,
            codewords >> (bit_offsets & 31).view(np.uint64),
        )
        packed = (
            (accumulators >> 32 | np.roll(accumulators, 1)).astype(">u4").view(np.uint8)
        )
        return RaggedArray(packed[: byte_offsets[-1]], byte_offsets), RaggedArray(
            checkpoints, lengths_to_offsets(block_counts)
        )

    def decode(
        self, payloads: RaggedArray, checkpoints: RaggedArray, counts: np.ndarray
    ) -> RaggedArray:
        """Decode `counts` ids per row, starting at its first given checkpoint. Lookups are vectorized across blocks."""
        ids, code_lengths = self._by_prefix
        padded = np.concatenate([payloads.values, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = checkpoints.values + 8 * np.repeat(
            payloads.offsets[:-1], checkpoints.lengths
        )
        decoded = np.empty((IDS_PER_BLOCK, len(bit_offsets)), np.uint32)
        for step_ids in decoded:
            prefixes = (
                windows.take(bit_offsets >> 3, mode="clip")
                >> 32 - self._longest - (bit_offsets & 7)
                & len(ids) - 1
            )
            ids.take(prefixes, out=step_ids, mode="clip")
            bit_offsets += code_lengths.take(prefixes)
        remaining = np.repeat(
            counts, checkpoints.lengths
        ) - IDS_PER_BLOCK * concat_ranges(0, checkpoints.lengths)
        return RaggedArray(
            decoded.T[np.arange(IDS_PER_BLOCK) < remaining[:, None]],
            lengths_to_offsets(counts),
        )

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((self.ids, self.lengths))
        return self.ids[order].astype(np.uint32), self.lengths[order].astype(np.int64)

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding tables mapping each id to its codeword (left-aligned in 64 bits) and code length."""
        ids, lengths = self._in_code_order
        codewords, code_lengths = (
            np.zeros(int(ids.max(initial=0)) + 1, dtype)
            for dtype in (np.uint64, np.uint8)
        )
        codewords[ids], code_lengths[ids] = (
            lengths_to_offsets(1 << 32 - lengths)[:-1].astype(np.uint64) << 32,
            lengths,
        )
        return codewords, code_lengths

    @cached_property
    def _by_prefix(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding tables mapping each bit string of maximum code length to its leading codeword's id and length."""
        ids, lengths = self._in_code_order
        entries = np.resize(
            np.repeat(np.arange(len(ids)), 1 << self._longest - lengths),
            1 << self._longest,
        )
        return (
            np.append(ids, np.uint32(0))[entries],
            np.append(lengths, 1).astype(np.uint8)[entries],
        )
