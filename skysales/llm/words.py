"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A block holds the UTF-8 bytes of some whole texts. Word borders come from a
table over byte values, and the hash of every word from one running sum over
the block, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C13  # odd, and one less is twice an odd number
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for every byte value outside the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base % (1 << 64), dtype=np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


@dataclass
class Block:
    """Some whole texts: row numbers ``first`` to ``first + len(offsets) - 2`` of a batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts (null: empty) into blocks of about ``size`` bytes; a longer text is a block of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """``hashes`` of all words in order, their byte spans, and where each text's words begin (one entry more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span; equal bytes give equal hashes wherever they stand."""
    n = len(data) + 1
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", _STEP, n)[: n - 1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", pow(_STEP, -1, 1 << 64), n)[starts])


def hash_words(block: Block, is_word: np.ndarray) -> Words:
    """Words of each text: maximal runs of bytes in ``is_word``, A-Z read as a-z."""
    n = len(block.data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = is_word[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    cuts = block.offsets[1:-1]  # two texts may touch without a separator
    cuts = cuts[(cuts > 0) & (cuts < n)]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]]) if len(cuts) else cuts
    begins[cuts] = True
    ends[cuts] = True
    starts, stops = np.flatnonzero(begins[:n]), np.flatnonzero(ends)
    hashes = hash_spans(LOWER[block.data], starts, stops)
    return Words(hashes, starts, stops, np.searchsorted(starts, block.offsets))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words; run i begins at word i."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, length, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(_STEP) + hashes[k : k + count]
    return mix(total)


def cut_spans(text: str | None, spans) -> str | None:
    """``text`` without the given (start, end) places, counted in UTF-8 bytes, in order and apart from each other."""
    if text is None or spans is None or not len(spans):
        return text
    data, at, kept = text.encode(), 0, []
    for span in spans:
        kept.append(data[at : span["start"]])
        at = span["end"]
    return b"".join([*kept, data[at:]]).decode()
