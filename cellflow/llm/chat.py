"""Format chats of any known layout as one training text with a loss mask, and read it back.

A record is a JSON object. The set of its nested field paths, hashed, is its fingerprint, and the
fingerprint selects a declarative mapping that says where the turns are. All layouts become the same
rows: chat, turn, role, text. The template then marks turns, and escapes control strings within roles
and texts so that no text can open or close a turn and every text can be read back exactly.

* Null roles and texts count as empty; a record that is null, no object or of an unknown layout is
  returned by ``unmapped`` and gives no turns.
* Turns come by number, nulls first; equal numbers by role, then text, so repeated rows stay.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import named
from cellflow.sources.catalog import read_table

TURNS = "chat long, turn long, role string, text string"


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    ``paths`` are the field paths that make up the layout, ``[]`` stands for the elements of a list.
    ``turns`` is the path of the list of turns with their ``role`` and ``text`` fields, or each of
    ``fixed`` is a role and the field that holds its text. ``turn`` is the field with a turn's number.
    """

    paths: tuple[str, ...]
    turns: str = ""
    role: str = "role"
    text: str = "text"
    turn: str = ""
    fixed: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Mapping(("role", "text", "turn"), turn="turn"),
    Mapping(("messages", "messages[].content", "messages[].role"), turns="messages", text="content"),
    Mapping(("conversations", "conversations[].from", "conversations[].value"), turns="conversations", role="from", text="value"),
    Mapping(("completion", "prompt"), fixed=(("user", "prompt"), ("assistant", "completion"))),
    Mapping(("instruction", "output"), fixed=(("user", "instruction"), ("assistant", "output"))),
    Mapping(("input", "instruction", "output"), fixed=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all nested fields of a parsed JSON value."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in {f"{at}.{k}".lstrip("."), *field_paths(v, f"{at}.{k}".lstrip("."))}}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at}[]")}
    return set()


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def turns_of(record: str | None, mappings: dict[str, Mapping]) -> list[tuple[int | None, str, str]] | None:
    """(turn, role, text) of a record; None if no mapping has its fingerprint."""
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None
    mapping = mappings.get(fingerprint(field_paths(value)))
    if mapping is None:
        return None
    said = lambda x: x if isinstance(x, str) else "" if x is None else json.dumps(x, ensure_ascii=False)
    if mapping.fixed:
        return [(i, role, said(value[field])) for i, (role, field) in enumerate(mapping.fixed) if value[field] is not None]
    if not mapping.turns:
        return [(value[mapping.turn] if mapping.turn else 0, said(value[mapping.role]), said(value[mapping.text]))]
    return [(i, ROLE_NAMES.get(said(t.get(mapping.role)), said(t.get(mapping.role))), said(t.get(mapping.text))) for i, t in enumerate(value[mapping.turns])]


def canonical_turns(records: DataFrame, id_col: str = "chat", record_col: str = "record", layouts: tuple[Mapping, ...] = LAYOUTS) -> DataFrame:
    """One row (chat, turn, role, text) per turn of the JSON records."""
    mappings = {fingerprint(m.paths): m for m in layouts}

    def turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(chat, *t) for chat, record in zip(batch["chat"].tolist(), batch["record"]) for t in turns_of(record, mappings) or ()]
            out = pd.DataFrame(rows, columns=["chat", "turn", "role", "text"])
            yield out.astype({"chat": "Int64", "turn": "Int64"})

    return records.select(named(id_col).cast("long").alias("chat"), named(record_col).cast("string").alias("record")).mapInPandas(turns, TURNS)


def unmapped(records: DataFrame, record_col: str = "record", layouts: tuple[Mapping, ...] = LAYOUTS) -> DataFrame:
    """The records that no layout fits."""
    mappings = {fingerprint(m.paths): m for m in layouts}

    @F.pandas_udf("boolean")
    def fits(column: pd.Series) -> pd.Series:
        return column.map(lambda record: turns_of(record, mappings) is not None).astype(bool)

    return records.where(~fits(named(record_col).cast("string")))


#: The template: each turn is OPEN role NEXT text CLOSE.
OPEN, NEXT, CLOSE = "<|turn|>", "<|text|>", "<|end|>\n"
#: What chat templates treat as control strings: a bracket, any backslashes, and the rest.
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\]|/?<?/?SYS>|start_of_turn>|end_of_turn>)"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\]|/?<?/?SYS>|start_of_turn>|end_of_turn>)"


def escaped(text: str) -> str:
    """Put one more backslash into every control string, which then is none."""
    return re.sub(_CONTROL, r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return re.sub(_ESCAPED, r"\1\2\3", text)


def formatted(role: str, text: str) -> str:
    return f"{OPEN}{escaped(role)}{NEXT}{escaped(text)}{CLOSE}"


_TURN = re.compile(re.escape(OPEN) + "(.*?)" + re.escape(NEXT) + "(.*?)" + re.escape(CLOSE), re.DOTALL)


def read_turns(text: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn of a formatted text; start and end bound the escaped text."""
    return [(unescaped(m[1]), unescaped(m[2]), m.start(2), m.end(2)) for m in _TURN.finditer(text)]


def format_chats(turns: DataFrame) -> DataFrame:
    """Per turn, in order within each partition: chat, turn, formatted, loss_start, loss_end.

    All turns of a chat are in one partition and come one after another; the chat's text is their
    concatenation. The model learns the part from loss_start to loss_end, null where it learns nothing.
    """

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [formatted(role or "", said or "") for role, said in zip(batch["role"], batch["text"])]
            end = pd.Series([len(t) - len(CLOSE) for t in text], dtype="Int64")
            start = pd.Series([len(OPEN) + len(escaped(role or "")) + len(NEXT) for role in batch["role"]], dtype="Int64")
            learnt = pd.Series([role == "assistant" for role in batch["role"]], dtype=bool)
            yield pd.DataFrame({"chat": batch["chat"].astype("Int64"), "turn": batch["turn"].astype("Int64"), "formatted": text, "loss_start": start.where(learnt), "loss_end": end.where(learnt)})

    ordered = turns.repartition("chat").sortWithinPartitions("chat", "turn", "role", "text")
    return ordered.mapInPandas(lines, "chat long, turn long, formatted string, loss_start long, loss_end long")


def chat_digests(formatted_turns: DataFrame) -> DataFrame:
    """Read formatted chats back: one row of counts and digests per chat.

    The rows come as ``format_chats`` leaves them, and only the running digests of one chat are held.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, state = None, None

        def row():
            return chat, state["turns"], state["all"].hexdigest(), state["loss"], state["learnt"].hexdigest(), state["chars"]

        for batch in batches:
            out = []
            keys = [None if pd.isna(c) else int(c) for c in batch["chat"]]
            for key, text, start, end in zip(keys, batch["formatted"], batch["loss_start"], batch["loss_end"]):
                if state is None or key != chat:
                    if state is not None:
                        out.append(row())
                    chat, state = key, {"turns": 0, "all": hashlib.sha256(), "loss": 0, "learnt": hashlib.sha256(), "chars": 0}
                for role, said, _, _ in read_turns(text):
                    state["turns"] += 1
                    state["all"].update(f"{role}\n{said}\n".encode())
                state["chars"] += len(text)
                if not pd.isna(start):
                    learnt = unescaped(text[int(start) : int(end)])
                    state["loss"] += len(learnt)
                    state["learnt"].update(learnt.encode())
            yield _digest_rows(out)
        if state is not None:
            yield _digest_rows([row()])

    return formatted_turns.mapInPandas(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest_rows(rows: list[tuple]) -> pd.DataFrame:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64", "n_turns": "int64", "loss_chars": "int64", "formatted_chars": "int64"})


def turn_records(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Rows (id, turn, role, text) as records of the layout that keeps one turn per record."""
    record = F.to_json(F.struct("turn", "role", "text"), {"ignoreNullFields": "false"})
    return rows.select(named(id_col).cast("long").alias("chat"), record.alias("record"))
