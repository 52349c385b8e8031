"""Arrow text columns as NumPy byte arrays: bounded blocks, words and their hashes.

Texts are read from Arrow's buffers without making a Python object per text or
word, so a task's memory is a small multiple of one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
#: Bytes of a span that are hashed side by side with other spans; what is longer is hashed alone.
SIDE_BY_SIDE = 1024
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32


@dataclass
class TextBlock:
    """Consecutive texts: text i is data[starts[i]:starts[i + 1]]; null texts are empty."""

    data: np.ndarray
    starts: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.starts) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts of about block_bytes each."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    starts = starts[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(starts, starts[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextBlock(data[starts[row] : starts[stop]], starts[row : stop + 1] - starts[row], row)
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * _SECOND
    return values ^ (values >> np.uint64(32))


def word_bounds(block: TextBlock, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that aren't `between` words, and each text's first word number.

    The third array has one entry more than the block has texts.
    """
    inside = ~between[block.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    opens = block.starts[:-1][block.starts[:-1] < len(inside)]
    before[opens] = False
    first = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[opens[opens > 0] - 1] = False
    last = np.flatnonzero(inside & ~after) + 1
    return first, last, np.searchsorted(first, block.starts)


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[first:last], taken eight bytes at a time over all spans."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = last - first
    hashes = mix(length.astype(np.uint64) + _SECOND)
    hashes = mix(hashes ^ (eights[first] & _LOW_BYTES[np.minimum(length, 8)]))
    rest, done = np.flatnonzero(length > 8), 8
    while len(rest) and done < SIDE_BY_SIDE:
        at, left = first[rest] + done, length[rest] - done
        hashes[rest] = mix(hashes[rest] ^ (eights[at] & _LOW_BYTES[np.minimum(left, 8)]))
        rest, done = rest[left > 8], done + 8
    for span in rest:
        digest = hashlib.blake2b(data[first[span] : last[span]].tobytes(), digest_size=8).digest()
        hashes[span] = np.frombuffer(digest, dtype="<u8")[0]
    return hashes


def count_per_text(positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many of the sorted positions lie in each text."""
    return np.diff(np.searchsorted(positions, starts))
