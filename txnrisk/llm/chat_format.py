"""Conversations as training text that can be read back without loss.

Each turn stands between control strings.  A turn is written as it is, read
again by the grammar's parser and compared; if anything differs, the control
strings inside it are escaped.  Only assistant texts are learned from.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings before and after a turn, by role; other roles stand in the text's first line.
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", "</s>")}
OTHER_MARKS = ("[TURN] ", " [/TURN]")
LEARNED = "assistant"
_CONTROL = re.compile(r"\[/?(?:SYS|INST|TURN)\]|</?s>")
#: A control string with any number of backslashes after its first character.
_MAYBE_ESCAPED = re.compile(r"([\[<])(\\*)(/?(?:(?:SYS|INST|TURN)\]|s>))")


def escape(text: str) -> str:
    return _MAYBE_ESCAPED.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _MAYBE_ESCAPED.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; start and end bound the text as written.

    Raises ValueError for what the grammar doesn't allow.
    """
    turns, at = [], 0
    opens = {a: (role, b) for role, (a, b) in [*MARKS.items(), (None, OTHER_MARKS)]}
    while at < len(formatted):
        mark = next((a for a in opens if formatted.startswith(a, at)), None)
        if mark is None:
            raise ValueError(f"no turn begins at {at}")
        (role, close), start = opens[mark], at + len(mark)
        found = _CONTROL.search(formatted, start)
        end = found.end() - len(close) if found else -1
        if end < start or not formatted.startswith(close, end):
            raise ValueError(f"the turn at {at} has no end")
        at = end + len(close)
        if role is None:
            line = formatted.find("\n", start, end)
            if line < 0:
                raise ValueError(f"the turn at {start} has no role")
            role, start = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(formatted[start:line])), line + 1
        turns.append((role, unescape(formatted[start:end]), start, end))
    return turns


def render(role: str, text: str) -> str:
    """A turn that ``parse`` reads back as the same role and text."""
    before, after = MARKS.get(role, OTHER_MARKS)
    if role not in MARKS:
        before += escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    for body in (text, escape(text)):
        try:
            if [t[:2] for t in parse(before + body + after)] == [(role, text)]:
                return before + body + after
        except ValueError:
            continue
    raise AssertionError("an escaped turn is always read back")


def _render_turns(batches):
    for batch in batches:
        texts, spans = [], []
        for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
            texts.append(render(role or "", text or ""))
            (_, _, start, end), = parse(texts[-1])
            spans.append((start, end) if role == LEARNED else (0, 0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(texts, pa.string()), *(pa.array([s[i] for s in spans], pa.int64()) for i in (0, 1))],
            names=["conv_id", "formatted", "loss_start", "loss_end"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted text of every turn, a conversation's rows together and in order.

    Takes conv_id, turn, role and text; other columns are ignored.  Joined, the
    ``formatted`` texts of a conversation are its training text; ``loss_start`` and
    ``loss_end`` bound what is learned from within each (both 0: nothing).  A turn
    is a row of its own, so that no conversation need fit in memory.  Null roles and
    texts count as empty, a null conv_id as a conversation like any other; rows
    of one turn number follow by role and text, and repeated rows are all kept.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_render_turns, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, "
                                       "formatted string, loss_start long, loss_end long"))


class _Digest:
    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text, _, _ in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[start:end])
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


_DIGEST_COLUMNS = {"n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string",
                   "formatted_chars": "long"}


def _digest(batches):
    now, done = None, []
    kind = None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv_id != conv_id:
                done += [now.row()] if now else []
                now = _Digest(conv_id)
            now.add(*turn)
        if len(done) > 1000:
            yield _digest_batch(done, kind)
            done = []
    if now:
        yield _digest_batch([*done, now.row()], kind)


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, *(pa.string() if t == "string" else pa.int64() for t in _DIGEST_COLUMNS.values())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["conv_id", *_DIGEST_COLUMNS])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation, to compare with its source.

    Per conv_id: ``n_turns``, ``turns_sha256`` (role, newline, text, newline of each
    turn), ``loss_chars`` and ``loss_sha256`` of the text learned from, and
    ``formatted_chars``.  See ``format_conversations`` for odd rows.
    """
    formatted = format_conversations(turns)  # its rows stay where they are, in order
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(_digest, f"conv_id {kind}, " + ", ".join(f"{c} {t}" for c, t in _DIGEST_COLUMNS.items()))
