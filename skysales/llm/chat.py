"""Chat records of many layouts as turns in one template.

Data sets write conversations down as prompts with completions, instructions
with inputs, or lists of messages. The paths of the fields that hold a value
make a record's fingerprint, and the fingerprint selects one of the declared
layouts, which says where the turns are. A layout has one fingerprint for every
choice of its optional fields.

In the template, control strings mark where a turn begins and ends. Texts may
hold the same strings, so every ``<|`` inside a role or text gets a backslash
between its characters, or one more if there are some. No control string is left
in a text then, and taking one backslash away gives back the text as it was.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

BEGIN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

def _texts(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


# Every field that a layout knows; reading JSON with this type leaves others out.
RECORD = (
    _texts("system", "prompt", "completion", "instruction", "input", "output")
    .add("messages", ArrayType(_texts("role", "content")))
    .add("conversations", ArrayType(_texts("from", "value")))
)

# Role names of the layout `conversations`; others stay as they are.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Field paths that a record of this layout may hold, at least ``least`` of them, and where its turns are.

    ``turns`` names a role and the fields of its text, joined by an empty line;
    ``listed`` names a list of messages with the fields of role and text.
    """

    paths: tuple[str, ...]
    least: int = 1
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    listed: tuple[str, str, str] | None = None

    def shapes(self) -> Iterator[str]:
        for size in range(self.least, len(self.paths) + 1):
            for chosen in combinations(sorted(self.paths), size):
                yield " ".join(chosen)


LAYOUTS = {
    "prompt": Layout(("system", "prompt", "completion"), turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    "instruction": Layout(
        ("system", "instruction", "input", "output"), turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))
    ),
    "messages": Layout(("messages", "messages.role", "messages.content"), listed=("messages", "role", "content")),
    "conversations": Layout(("conversations", "conversations.from", "conversations.value"), listed=("conversations", "from", "value")),
}

# The layout of each shape; one that fits several belongs to the first.
LAYOUT_OF_SHAPE = {shape: name for name, layout in reversed(LAYOUTS.items()) for shape in layout.shapes()}


def _present(record: Column, fields: StructType, above: str = "") -> Iterator[tuple[str, Column]]:
    """Each field path with whether the record holds a value there; in a list, whether any element does."""
    for field in fields:
        value, path = record[field.name], above + field.name
        yield path, value.isNotNull()
        if isinstance(field.dataType, StructType):
            yield from _present(value, field.dataType, f"{path}.")
        elif isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType):
            for inner in field.dataType.elementType.names:
                yield f"{path}.{inner}", F.exists(value[inner], F.isnotnull)


def record_shape(record: Column, fields: StructType = RECORD) -> Column:
    """The sorted field paths that hold a value, with a space between."""
    return F.concat_ws(" ", *[F.when(present, F.lit(path)) for path, present in sorted(_present(record, fields), key=lambda p: p[0])])


def _turns(record: Column, layout: Layout) -> Column:
    """The record's turns as an array of role and text; fields without a value give none, messages without text an empty one."""
    if layout.listed:
        messages, role, text = layout.listed
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        named = (lambda r: F.coalesce(names[r], r, F.lit(""))) if messages == "conversations" else (lambda r: F.coalesce(r, F.lit("")))
        return F.transform(record[messages], lambda m: F.struct(named(m[role]).alias("role"), F.coalesce(m[text], F.lit("")).alias("text")))
    turns = [
        F.when(F.coalesce(*[record[f] for f in fields]).isNotNull(), F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *[record[f] for f in fields]).alias("text")))
        for role, fields in layout.turns
    ]
    return F.array_compact(F.array(*turns))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``position``, ``role`` and ``text``: the turns of every record whose layout is known.

    Reads ``conv_id``, ``part`` (the place of the record in its conversation)
    and ``record``, a struct of type RECORD. ``unknown_layouts`` counts the
    records that give no turns because no layout fits.
    """
    record = F.col("record")
    known = F.create_map(*[x for shape, name in LAYOUT_OF_SHAPE.items() for x in (F.xxhash64(F.lit(shape)), F.lit(name))])
    layout = F.try_element_at(known, F.col("fingerprint"))
    by_name = F.coalesce(*[F.when(F.col("layout") == name, _turns(record, layout)) for name, layout in LAYOUTS.items()])
    marked = records.select("conv_id", "part", "record", F.xxhash64(record_shape(record)).alias("fingerprint")).withColumn("layout", layout)
    return marked.select("conv_id", "part", F.posexplode(by_name).alias("position", "turn")).select("conv_id", "part", "position", "turn.*")


def unknown_layouts(records: DataFrame) -> DataFrame:
    """``shape``, the field paths of records that fit no layout, and ``records``, how many there are."""
    return records.groupBy(record_shape(F.col("record")).alias("shape")).agg(F.count("*").alias("records")).where(~F.col("shape").isin(list(LAYOUT_OF_SHAPE)))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_turns(records: DataFrame) -> DataFrame:
    """Every turn of the records in the template, and which part of it is to be learned.

    Returns ``conv_id``, ``part``, ``position``, ``formatted``, ``loss_start``
    and ``loss_length``: characters of ``formatted`` that a model should learn to
    write, null in turns that aren't the assistant's. A conversation's text is
    that of its turns in the order of ``part`` and ``position``. It is left in
    turns, so that no conversation is too long for one row.
    """
    turns = canonical_turns(records).select("conv_id", "part", "position", "role", escape(F.col("role")).alias("marked_role"), escape(F.col("text")).alias("marked_text"))
    learned = F.col("role") == LEARNED_ROLE
    return turns.select(
        "conv_id", "part", "position",
        F.concat(F.lit(BEGIN), "marked_role", F.lit(TEXT), "marked_text", F.lit(END)).alias("formatted"),
        F.when(learned, F.length("marked_role") + len(BEGIN + TEXT)).alias("loss_start"),
        F.when(learned, F.length("marked_text")).alias("loss_length"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Role, text and learned text of formatted turns, as they were before."""
    inner = F.expr(f"substr(formatted, {len(BEGIN) + 1}, length(formatted) - {len(BEGIN + END)})")
    role = F.substring_index(inner, TEXT, 1)
    return formatted.select(
        "conv_id", "part", "position", unescape(role).alias("role"), unescape(F.substring(inner, F.length(role) + len(TEXT) + 1, F.length(inner))).alias("text"),
        unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))).alias("learned"), F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def conversation_digests(turns: DataFrame) -> DataFrame:
    """A row per conversation of ``read_turns``: its size, and digests of all turns and of the learned text.

    A digest reads its text in order, so each conversation goes through one task,
    turn by turn and without being held in memory.
    """
    ids = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches):
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current[0]:
                    if current is not None:
                        done.append(_closed(current))
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{row['role']}\n{row['text']}\n".encode())
                current[3] += len(row["learned"] or "")
                current[4].update((row["learned"] or "").encode())
                current[5] += row["formatted_chars"]
            yield _rows(done)
        if current is not None:
            yield _rows([_closed(current)])

    def _closed(c: list) -> tuple:
        return (c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) if done else [()] * 6
        kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    id_type = pa.string() if ids == "string" else pa.int64()
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "position", "role", "text")
    return ordered.mapInArrow(digest, f"conv_id {ids}, {DIGESTS}")
