"""Chat records of many layouts as one training format.

The nested field paths of a record are its fingerprint. It selects a declarative
mapping that says where the conversation, the position, the roles and the texts
lie, so a new source needs one more entry in ``LAYOUTS`` and no code. Canonical
turns are written with markers around them; texts that contain a marker are
escaped, and everything can be read back exactly. A conversation is a run of
rows, one per turn, so that even a very long one never has to fit one row.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Shape = dict | list | None


@dataclass(frozen=True)
class Layout:
    """Where the parts of a record lie.

    ``fields`` shows its nesting, with None for plain values. ``turns`` pairs a
    role with the path of its text; a role that starts with ``$`` is a path as
    well. With ``each``, both are fields of every element of that array.
    ``names`` translates roles.
    """

    fields: Shape
    conversation: str
    turn: str
    turns: tuple[tuple[str, str], ...]
    each: str | None = None
    names: tuple[tuple[str, str], ...] = ()


SPEAKERS = (("human", "user"), ("gpt", "assistant"))
LAYOUTS = (
    Layout(dict.fromkeys(["conv_id", "turn", "role", "text"]), "$.conv_id", "$.turn", (("$.role", "$.text"),)),
    Layout(dict.fromkeys(["id", "index", "from", "value"]), "$.id", "$.index", (("$.from", "$.value"),), names=SPEAKERS),
    Layout(dict.fromkeys(["id", "index", "prompt"]), "$.id", "$.index", (("user", "$.prompt"),)),
    Layout(dict.fromkeys(["id", "index", "completion"]), "$.id", "$.index", (("assistant", "$.completion"),)),
    Layout(dict.fromkeys(["id", "index", "prompt", "completion"]), "$.id", "$.index", (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout(
        {"meta": dict.fromkeys(["id", "index"]), "instruction": None, "output": None},
        "$.meta.id",
        "$.meta.index",
        (("user", "$.instruction"), ("assistant", "$.output")),
    ),
    Layout(
        {"meta": dict.fromkeys(["id", "index"]), "messages": [dict.fromkeys(["role", "content"])]},
        "$.meta.id",
        "$.meta.index",
        (("role", "content"),),
        each="$.messages",
    ),
)

# Spark's JSON parser refuses longer texts; records beyond this are read in Python.
LONG_RECORD = 20_000_000
TURN_SCHEMA = "conv_id long, turn long, part int, role string, text string"

# The markers: trained turns, all other turns.
ANSWER, ANSWER_END, OTHER, OTHER_END = "<s>", "</s>", "[INST]", "[/INST]"
MARKER = r"([<\[])(/?(?:s>|INST\]))"


def spelled(fields: Shape) -> str:
    """The nesting of ``fields`` as Spark spells a schema, without plain types."""
    if isinstance(fields, dict):
        return "OBJECT<" + ", ".join(name + (f": {spelled(part)}" if part else "") for name, part in sorted(fields.items())) + ">"
    return f"ARRAY<{spelled(fields[0])}>" if fields else ""


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a parsed record."""
    return F.sha2(F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z_]+(?:\([0-9, ]*\))?", ""), 256)


def shape_of(value: Any) -> Shape:
    """The nesting of a record read by ``json``, as in ``Layout.fields``."""
    if isinstance(value, dict):
        return {name: shape_of(part) for name, part in value.items()}
    return [shape_of(value[0]) if value else None] if isinstance(value, list) else None


def turns_of(record: str, layouts: tuple[Layout, ...]) -> list[tuple]:
    """The turns of one record by the same mappings; none if no layout describes it."""
    try:
        value = json.loads(record)
    except ValueError:
        return []
    layout = next((each for each in layouts if each.fields == shape_of(value)), None)
    if layout is None:
        return []

    def at(path: str) -> Any:
        found = value
        for name in path.split(".")[1:]:
            found = found[name]
        return found

    def turn(role: Any, text: Any) -> tuple[str, str]:
        role, text = ("" if part is None else part if isinstance(part, str) else json.dumps(part) for part in (role, text))
        return dict(layout.names).get(role, role), text

    if layout.each:
        (role, text), = layout.turns
        turns = [turn(row[role], row[text]) for row in at(layout.each)]
    else:
        turns = [turn(at(role) if role.startswith("$") else role, at(text)) for role, text in layout.turns]
    place = [None if number is None else int(number) for number in (at(layout.conversation), at(layout.turn))]
    return [(*place, part, *each) for part, each in enumerate(turns)]


def long_turns(records: DataFrame, record_col: str, layouts: tuple[Layout, ...]) -> DataFrame:
    """``canonical_turns`` of the records that are too long for Spark's JSON parser."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in TURN_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string()]
        for batch in batches:
            for record in batch.column(0):
                rows = turns_of(record.as_py(), layouts)
                columns = zip(*rows) if rows else ((),) * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return records.where(F.length(record_col) > LONG_RECORD).select(record_col).mapInArrow(read, TURN_SCHEMA)


def canonical_turns(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``turn``, ``part``, ``role`` and ``text`` of every turn.

    ``record_col`` holds JSON text. ``part`` numbers the turns of one record.
    Missing roles and texts are empty. Records that are no JSON or have an
    unknown layout are left out; ``unknown_records`` returns them. Texts may have
    any length.
    """
    short = F.coalesce(F.length(record_col), F.lit(0)) <= LONG_RECORD
    parsed = records.where(short).select(F.try_parse_json(record_col).alias("r")).withColumn("print", fingerprint(F.col("r")))

    def value(path: str, kind: str = "string") -> Column:
        return F.try_variant_get("r", path, kind)

    def named(role: Column, layout: Layout) -> Column:
        for old, new in layout.names:
            role = F.when(role == old, new).otherwise(role)
        return F.coalesce(role, F.lit(""))

    def turn(role: Column, text: Column, layout: Layout) -> Column:
        return F.struct(named(role, layout).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def turns(layout: Layout) -> Column:
        if layout.each:
            (role, text), = layout.turns
            rows = value(layout.each, f"array<struct<`{role}`:string,`{text}`:string>>")
            return F.transform(rows, lambda row: turn(row[role], row[text], layout))
        return F.array(*(turn(value(role) if role.startswith("$") else F.lit(role), value(text), layout) for role, text in layout.turns))

    chosen = F.lit(None)
    for layout in layouts:
        mapped = F.struct(value(layout.conversation, "long").alias("conv_id"), value(layout.turn, "long").alias("turn"), turns(layout).alias("turns"))
        known = F.col("print") == hashlib.sha256(spelled(layout.fields).encode()).hexdigest()
        chosen = F.when(known, mapped).otherwise(chosen)
    found = parsed.select(chosen.alias("c")).where(F.col("c").isNotNull())
    turns_found = found.select("c.conv_id", "c.turn", F.posexplode("c.turns").alias("part", "t")).select("conv_id", "turn", "part", "t.role", "t.text")
    return turns_found.unionAll(long_turns(records, record_col, layouts))


def unknown_records(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The records that no layout describes, NULL and broken JSON included."""
    known = [hashlib.sha256(spelled(layout.fields).encode()).hexdigest() for layout in layouts]
    mapped = fingerprint(F.try_parse_json(record_col)).isin(known)

    @F.udf("boolean", useArrow=True)
    def described(record: str) -> bool:
        return bool(turns_of(record, layouts))

    long = F.length(record_col) > LONG_RECORD
    return records.where(~F.coalesce(F.when(long, described(F.when(long, F.col(record_col)).otherwise("0"))).otherwise(mapped), F.lit(False)))


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), MARKER, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted`` in place of role and text, and the part of it
    to train on: ``loss_start`` and ``loss_end``, in code points.

    A conversation's training text is the concatenation of its rows by
    ``turn`` and ``part``. Only assistant texts are trained on.
    """
    text = escaped(F.col("text"))
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    answer = F.col("role") == "assistant"
    whole = F.when(answer, F.concat(F.lit(ANSWER), text, F.lit(ANSWER_END)))
    whole = whole.otherwise(F.concat(F.lit(OTHER), role, F.lit("\n"), text, F.lit(OTHER_END)))
    rest = [c for c in turns.columns if c not in ("role", "text")]
    start = F.when(F.col("_answer"), len(ANSWER)).otherwise(0)
    end = F.when(F.col("_answer"), F.length("formatted") - len(ANSWER_END)).otherwise(0)
    marked = turns.select(*rest, whole.alias("formatted"), answer.alias("_answer"))
    return marked.select(*rest, "formatted", start.alias("loss_start"), end.alias("loss_end"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` rows with ``role`` and ``text`` as they were, and ``learned``,
    the text under the loss mask."""
    whole = F.col("formatted")
    answer = whole.startswith(ANSWER)
    raw_role = F.regexp_extract(whole, r"(?s)^\[INST\]((?:[^\\\n]|\\.)*+)\n", 1)
    first = F.when(answer, len(ANSWER)).otherwise(F.length(raw_role) + len(OTHER) + 1)
    last = F.length(whole) - F.when(answer, len(ANSWER_END)).otherwise(len(OTHER_END))
    masked = F.substring(whole, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.withColumns(
        {
            "role": F.when(answer, "assistant").otherwise(unescaped(raw_role)),
            "text": unescaped(F.substring(whole, first + 1, last - first)),
            "learned": unescaped(masked),
        }
    )


def conversation_digests(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Format all records and describe each conversation as read back.

    ``n_turns``; ``turns_sha256`` over role, line end, text, line end of every
    turn; ``loss_chars`` and ``loss_sha256`` of the texts under the loss mask;
    ``formatted_chars``. Turns of one conversation follow ``turn``, then
    ``part``, role and text. Digests are updated turn by turn.
    """
    read = read_turns(format_turns(canonical_turns(records, record_col)))
    order = ["conv_id", "turn", "part", "role", "text"]
    ordered = read.select(*order, "learned", F.length("formatted").alias("chars")).repartition("conv_id").sortWithinPartitions(*order)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done, begun = [], False
        conversation = turns = loss = learned = chars = None
        count = 0

        def finished() -> tuple:
            return conversation, count, turns.hexdigest(), learned, loss.hexdigest(), chars

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

        for batch in batches:
            for row in batch.to_pylist():
                if not begun or row["conv_id"] != conversation:
                    if begun:
                        done.append(finished())
                    begun, conversation = True, row["conv_id"]
                    turns, loss, count, learned, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                turns.update(f"{row['role']}\n{row['text']}\n".encode())
                loss.update(row["learned"].encode())
                count, learned, chars = count + 1, learned + len(row["learned"]), chars + row["chars"]
            if done:
                yield rows()
                done = []
        if begun:
            done.append(finished())
            yield rows()

    return ordered.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
