"""Chat records of any known layout as one marked-up text with a loss mask.

A record's layout shows in its nested field paths.  The fingerprint of those
that any layout declares selects a mapping, which names where the turns, roles
and texts lie; other fields are metadata.  Control
strings inside a text get a backslash after their first character, and one
more if they have some already, so the mark-up can always be read back.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
# Control strings of common chat templates; none may act inside a text.
CONTROL_STRINGS = [ROLE, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                   "<|im_start|>", "<|im_end|>", "<|startoftext|>", "<|endoftext|>"]

# Layouts: a list of turns with the names of its role and text fields, or single fields in order with their roles.
# Each may have a system text beside it, which comes first.
LAYOUTS = [
    {"turns": "messages", "role": "role", "text": "content"},
    {"turns": "conversations", "role": "from", "text": "value"},
    {"fields": {"prompt": "user", "completion": "assistant"}},
    {"fields": {"prompt": "user", "response": "assistant"}},
    {"fields": {"instruction": "user", "output": "assistant"}},
    {"fields": {"instruction": "user", "input": "user", "output": "assistant"}},
    {"fields": {"question": "user", "answer": "assistant"}},
]
SYSTEM = "system"
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

_PLAIN = re.compile("|".join(rf"{re.escape(s[0])}\\*{re.escape(s[1:])}" for s in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(rf"{re.escape(s[0])}\\+{re.escape(s[1:])}" for s in CONTROL_STRINGS))
_TURN = re.compile(re.escape(ROLE) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(lambda found: found[0][0] + "\\" + found[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: found[0][0] + found[0][2:], text)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all leaf fields; list items share a path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(item, f"{path}.{name}") for name, item in value.items())) if value else set()
    if isinstance(value, list):
        return set().union(*(field_paths(item, f"{path}[]") for item in value)) if value else set()
    return {path}


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def _layout_paths(layout: dict) -> set[str]:
    if "turns" in layout:
        return {f".{layout['turns']}[].{layout[name]}" for name in ("role", "text")}
    return {f".{name}" for name in layout["fields"]}


DECLARED = {f".{SYSTEM}"}.union(*map(_layout_paths, LAYOUTS))
MAPPINGS: dict[int, dict | None] = {}  # by fingerprint, filled as records come


def _find_layout(paths: set[str]) -> dict | None:
    """A list of turns with any of its fields, or else the smallest layout that has all single fields."""
    for layout in LAYOUTS:
        if "turns" in layout and paths & _layout_paths(layout):
            return layout
    single = paths - {f".{SYSTEM}"}
    fitting = [layout for layout in LAYOUTS if "fields" in layout and single and single <= _layout_paths(layout)]
    return min(fitting, key=lambda layout: len(layout["fields"]), default=None)


def _plain(value) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value)


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """(role, text) turns of a JSON record; None if no layout fits it.  Missing or null roles and texts are empty."""
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None
    paths = field_paths(value) & DECLARED
    name = fingerprint(paths)
    if name not in MAPPINGS:
        MAPPINGS[name] = _find_layout(paths)
    layout = MAPPINGS[name]
    if layout is None:
        return None
    turns = [(SYSTEM, value[SYSTEM])] if SYSTEM in value else []
    if "turns" in layout:
        listed = value.get(layout["turns"])
        if not isinstance(listed, list) or not all(isinstance(turn, dict) for turn in listed):
            return None
        turns += [(turn.get(layout["role"]), turn.get(layout["text"])) for turn in listed]
    else:
        turns += [(role, value.get(field)) for field, role in layout["fields"].items()]
    return [(ROLE_NAMES.get(_plain(role), _plain(role)), _plain(text)) for role, text in turns]


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The marked-up text, and where the assistant's texts start and end in it."""
    parts, length, starts, ends = [], 0, [], []
    for role, text in turns:
        head, body = f"{ROLE}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            starts.append(length + len(head))
            ends.append(length + len(head) + len(body))
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), starts, ends


def format_records(records: DataFrame, id_column: str, record_column: str) -> DataFrame:
    """Return (id, formatted, loss_starts, loss_ends) for JSON records.

    Offsets count code points and the loss mask covers assistant texts only.  A
    record that is null, broken or of an unknown layout stays, with a null
    ``formatted``.  Repeated rows are formatted each; other columns are ignored.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [canonical_turns(record) for record in batch.column(1).to_pylist()]
            rendered = [(None, None, None) if t is None else render(t) for t in turns]
            text, starts, ends = zip(*rendered) if rendered else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text, pa.string()), pa.array(starts, pa.list_(pa.int32())),
                                              pa.array(ends, pa.list_(pa.int32()))], names=["id", "formatted", "loss_starts", "loss_ends"])

    rows = records.select(F.col(id_column).alias("id"), F.col(record_column).alias("record"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(convert, f"id {kind}, formatted string, loss_starts array<int>, loss_ends array<int>").withColumnRenamed("id", id_column)


def read_back(formatted: DataFrame, id_column: str) -> DataFrame:
    """Return (id, turns, loss_text, formatted_chars) from formatted records.

    ``turns`` lists (role, text) as they were before; ``loss_text`` joins what
    the loss mask covers, unescaped.  Null records give nulls.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            turns = [None if t is None else [{"role": unescape(r), "text": unescape(x)} for r, x in _TURN.findall(t)] for t in texts]
            masked = [None if t is None else "".join(unescape(t[a:b]) for a, b in zip(starts, ends))
                      for t, starts, ends in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array(masked, pa.string()), pa.array([None if t is None else len(t) for t in texts], pa.int64())],
                names=["id", "turns", "loss_text", "formatted_chars"])

    rows = formatted.select(F.col(id_column).alias("id"), "formatted", "loss_starts", "loss_ends")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(parse, f"id {kind}, turns array<struct<role string, text string>>, loss_text string, formatted_chars long"
                           ).withColumnRenamed("id", id_column)


def conversation_records(conversations: DataFrame) -> DataFrame:
    """One JSON record per conversation from its rows in order of turn; ties go by role, then text.  Null texts are empty."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return conversations.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations, read them back and return digests of turns and loss mask per conversation."""
    back = read_back(format_records(conversation_records(conversations), "conv_id", "record"), "conv_id")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
