"""Words of whole texts as byte strings, for operators that count the words themselves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .words import LOWER, byte_table

PART_BYTES = 1 << 20


def word_marks(is_word: np.ndarray) -> bytes:
    """A table for ``bytes.translate``: word bytes stay, A-Z as a-z, and all others become a space."""
    return np.where(is_word, LOWER, ord(" ")).astype(np.uint8).tobytes()


# Letters and everything beyond ASCII, without and with digits.
LETTERS = word_marks(byte_table((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)))
LETTERS_AND_DIGITS = word_marks(byte_table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)))


def text_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def word_lists(text: bytes | None, marks: bytes) -> Iterator[list[bytes]]:
    """All words of a text in order, in lists from about ``PART_BYTES`` each, so that a long text takes no more memory."""
    marked, begin = (text or b"").translate(marks), 0
    while begin < len(marked):
        end = marked.find(b" ", begin + PART_BYTES)
        end = len(marked) if end < 0 else end
        yield marked[begin:end].split()
        begin = end
