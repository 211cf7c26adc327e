"""Chunk-level caching to avoid re-tokenizing repeated words within a task.

Byte-level tokenizers pre-tokenize text with `SPLIT_PATTERN`, and no token crosses a split. Two kinds of boundary are
splits in any context: a letter followed by a non-letter, and non-whitespace followed by whitespace. Splitting there
produces chunks that can be tokenized independently and that repeat frequently.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from weirlake.llm.ragged import RaggedArray

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_WHITESPACE_CODE_POINT = 0x3000
_MIN_THREE_BYTE_CODE_POINT = 0x800


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class ChunkTokenizer:
    """Tokenizes batches of text chunk by chunk, caching roughly `capacity` results of `tokenize`."""

    def __init__(
        self,
        tokenize: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = 500_000,
    ):
        self._tokenize = tokenize
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}
        self._ends_letter = _build_byte_suffix_table(
            str.isalpha, _MIN_THREE_BYTE_CODE_POINT
        )
        self._ends_space = _build_byte_suffix_table(
            str.isspace, _MAX_WHITESPACE_CODE_POINT + 1
        )

    def encode(self, texts: pa.Array, unsplit_rows: Iterable[int] = ()) -> RaggedArray:
        """Return the int32 token ids of each text. Each text indexed by `unsplit_rows` is treated as one chunk."""
        data = RaggedArray.of_binary(texts)
        boundaries = self._cuts(data, unsplit_rows)
        unique_chunks, chunk_indices = RaggedArray(data.values, boundaries).distinct()
        ids = self._ids(
            unique_chunks.to_binary().to_numpy(zero_copy_only=False).tolist()
        ).take(chunk_indices)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )

    def _cuts(self, texts: RaggedArray, unsplit_rows: Iterable[int]) -> np.ndarray:
        data = texts.values
        positions = np.flatnonzero(
            (data[2:] < 0x80) & ((data[2:] | 0x20) - ord("a") >= 26)
        )
        preceding_bytes = data.take(positions).astype(np.intp) << 8 | data[1:].take(
            positions
        )
        byte = data[2:].take(positions)
        is_whitespace = (byte == ord(" ")) | (byte == ord("\n"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:][positions] = self._ends_letter.take(
            preceding_bytes
        ) | is_whitespace & ~self._ends_space.take(preceding_bytes)
        for row in unsplit_rows:
            is_boundary[texts.offsets[row] : texts.offsets[row + 1]] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, chunks: list[bytes]) -> RaggedArray:
        """Return the token ids of each chunk, tokenizing only cache misses.

        A full cache keeps its older half, since frequent chunks tend to appear first. Long chunks are not cached.
        """
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        packed_ids = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self._tokenize([chunks[i].decode() for i in cache_misses])
        ):
            packed_ids[i] = array("i", ids).tobytes()
            if len(ids) <= 16:
                self._known[chunks[i]] = packed_ids[i]
        return RaggedArray.of_bytes(packed_ids, np.int32)


def _build_byte_suffix_table(
    rule: Callable[[str], bool], code_point_limit: int
) -> np.ndarray:
    """Build a lookup table marking the byte pairs that can end a UTF-8 character satisfying `rule`."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, filter(rule, map(chr, range(code_point_limit)))):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table.ravel()
