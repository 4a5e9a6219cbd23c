"""Pack tokenised documents into sequences of a fixed capacity by harmonic classes.

A document's tokens are cut into pieces whose lengths are the capacity divided
by 1, 2, 4, 8 and so on. Class k takes the pieces of length capacity / k, and k
of them fill a sequence exactly, so a worker fills the sequences of each class
from its own documents, without looking at other workers or at other classes.
What is left in a worker at its end is laid out from long to short; those few
sequences are as long as a power of two. No sequence needs padding.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 4096
ID_BYTES = 4
TEXTS_AT_ONCE = 200
CACHED_PARTS = 600_000  # about 150 MB in each worker

# Characters that Python's split() takes for white space and the tokenizers don't.
_ODD_BREAKS = re.compile("[\x1c-\x1f]")

# White space, digits, letters that no normal form changes and that have one small letter, and marks that begin no special token or contraction.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ \\t\\n\\r0-9!-&(-/:;=-@[-`{-~]*")

# Kinds of the bytes of such texts in small letters. A part is a run of one kind, but each digit is its own.
_WHITE, _DIGIT, _LETTER, _MARK = range(4)
_KINDS = np.full(256, _MARK, dtype=np.uint8)
_KINDS[list(b" \t\n\r")] = _WHITE
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[ord("a") : ord("z") + 1] = _LETTER
_KINDS[128:] = _LETTER

PIECES = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


class TextEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    For byte-level tokenizers that lower the case, drop white space and part
    letters, digits and marks, the ids of a text are those of its parts in a
    row. A part is encoded once and remembered until ``forget``, which a task
    calls at its end: workers live on, and other work needs their memory. Arrow
    finds the distinct parts of several texts, so no Python code runs for each
    part. Texts with rarer characters go by their words.
    """

    _of: dict[str, TextEncoder] = {}

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.whole = Tokenizer.from_str(tokenizer_json)
        self.model = self.whole.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def of(tokenizer_json: str) -> TextEncoder:
        if tokenizer_json not in TextEncoder._of:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
            TextEncoder._of[tokenizer_json] = TextEncoder(tokenizer_json)
        return TextEncoder._of[tokenizer_json]

    def forget(self) -> None:
        self.known = {}
        pa.default_memory_pool().release_unused()

    def _learn_words(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        self.known.update((w, array("I", x.ids).tobytes()) for w, x in zip(new, self.whole.encode_batch_fast(new, add_special_tokens=False)))

    def _ids_of_part(self, part: str) -> bytes:
        """A plain part is as the normal form would leave it and has nothing to part, so the model takes it at once."""
        spelled = part if part.isascii() else self.byte_level.pre_tokenize_str(part)[0][0]
        ids = self.known[part] = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        return ids

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        plain = [_PLAIN.fullmatch(t) is not None for t in texts]
        by_parts = iter(self._plain([t for t, p in zip(texts, plain) if p]))
        words = [[t] if _ODD_BREAKS.search(t) else t.split() for t, p in zip(texts, plain) if not p]
        self._learn_words(set().union(*words))
        by_words = (b"".join(map(self.known.__getitem__, row)) for row in words)
        return [next(by_parts if p else by_words) for p in plain]

    def _plain(self, texts: list[str]) -> list[bytes]:
        lowered = [t.lower().encode() for t in texts]
        joined = b"\n".join([*lowered, b""])
        if not joined:
            return []
        kinds = _KINDS[np.frombuffer(joined, dtype=np.uint8)]
        begins = np.flatnonzero(np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)]))
        borders = pa.py_buffer(np.append(begins, len(joined)))
        spoken = kinds[begins] != _WHITE
        parts = pa.LargeStringArray.from_buffers(len(begins), borders, pa.py_buffer(joined)).filter(pa.array(spoken)).dictionary_encode()
        begins, distinct = begins[spoken], parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if not distinct:
            return [b""] * len(texts)
        ids = [self._ids_of_part(part) if known is None else known for part, known in zip(distinct, map(self.known.get, distinct))]
        # The ids of all parts in a row: each part's run out of those of the distinct ones.
        lengths = np.array(list(map(len, ids))) // ID_BYTES
        which = parts.indices.to_numpy()
        ends = np.cumsum(lengths[which])
        shift = (np.cumsum(lengths) - lengths)[which] - (ends - lengths[which])
        row = np.frombuffer(b"".join(ids), dtype="<u4")[np.repeat(shift, lengths[which]) + np.arange(ends[-1])].tobytes()
        first_parts = np.searchsorted(begins, np.cumsum([0, *[len(t) + 1 for t in lowered]]))
        cuts = (np.append(0, ends)[first_parts] * ID_BYTES).tolist()
        return [row[begin:end] for begin, end in zip(cuts, cuts[1:])]


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Whole sequences first, then the rest as falling powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in range(capacity.bit_length() - 2, -1, -1) if rest >> b & 1]


class _Sequences:
    """Deals one worker's pieces into sequences; ``dealt`` collects rows of PIECES."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id, self.capacity = first_id, capacity
        self.open: dict[int, list[tuple]] = {}
        self.dealt: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.dealt.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple) -> None:
        waiting = self.open.setdefault(piece[2], [])
        waiting.append(piece)
        if len(waiting) * piece[2] == self.capacity:
            self._close(waiting)
            self.open[piece[2]] = []

    def finish(self) -> None:
        """Falling powers of two reach every power of two not below them exactly, so each cut falls between pieces."""
        rest = [p for length in sorted(self.open, reverse=True) for p in self.open[length]]
        row = 0
        for length in piece_lengths(sum(p[2] for p in rest), self.capacity):
            begin, filled = row, 0
            while filled < length:
                filled += rest[row][2]
                row += 1
            self._close(rest[begin:row])


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Every token of every document in exactly one sequence.

    Reads ``doc_id`` and ``text``. ``tokenizer_file`` is a file of the
    ``tokenizers`` library whose tokenizer drops white space (default:
    ``word_bpe_49k.json`` in the folder TOKENIZER_DIR); ``end_id`` follows each
    document. A null or empty text is that one id. ``capacity`` is a power of
    two. Repeated rows are packed once each.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``token_ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).
    Sequence ids follow from the partition, so a task that is run again gives
    the same rows.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(ID_BYTES, "little")
    schema = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.int64()) for f in PIECES.split(", ")])

    def pack(batches):
        encode = TextEncoder.of(shared.value)
        sequences = _Sequences(TaskContext.get().partitionId() << 40, capacity)

        def rows():
            dealt, sequences.dealt = sequences.dealt, []
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*dealt), schema.types)], schema=schema)

        try:
            for batch in batches:
                for begin in range(0, len(batch), TEXTS_AT_ONCE):
                    some = batch.slice(begin, TEXTS_AT_ONCE)
                    for doc_id, ids in zip(some.column(0).to_pylist(), encode([t or "" for t in some.column(1).to_pylist()])):
                        ids += end
                        tokens, start = len(ids) // ID_BYTES, 0
                        for length in piece_lengths(tokens, capacity):
                            sequences.add((doc_id, start, length, ids[start * ID_BYTES : (start + length) * ID_BYTES], tokens))
                            start += length
                    if len(sequences.dealt) > 5_000:
                        yield rows()
        finally:
            encode.forget()
        sequences.finish()
        if sequences.dealt:
            yield rows()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
