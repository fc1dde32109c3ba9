"""Chat conversations as one training text each, with a grammar that reads them back.

A turn is ``<turn ROLE>``, a line break, its text, a line break and ``</turn>``. A text is
first written as it is. If the reader does not recover it exactly, its control strings are
escaped with a backslash and it is read again; only what reads back identically is kept.
Turns are closed before the next one opens, so what holds for each turn holds for the
conversation, and a long conversation is never put together in memory.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "\n</turn>\n"
HEADER = re.compile(r"<turn ((?:[^>\\\n]|\\.)*)>\n")
UNESCAPED_END = re.compile(r"(?<!\\)</turn>")

FORMATTED = "conv_id long, turn long, role string, formatted string, text_start int, text_end int"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
           "loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Put one more backslash before every end mark inside a text."""
    return re.sub(r"(\\*</turn>)", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\*</turn>)", r"\1", text)


def escape_role(role: str) -> str:
    return re.sub(r"[\\>]", r"\\\g<0>", role).replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """All (role, text) of a formatted text; ValueError where it breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        header = HEADER.match(formatted, at)
        end = header and UNESCAPED_END.search(formatted, header.end())
        if not end or formatted[end.start() - 1:end.end() + 1] != END \
                or end.start() - 1 < header.end():
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape_role(header[1]),
                      unescape(formatted[header.end():end.start() - 1])))
        at = end.end() + 1
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn that reads back identically, and where its (escaped) text lies in it."""
    header = f"<turn {escape_role(role)}>\n"
    for body in (text, escape(text)):
        formatted = header + body + END
        try:
            if read_turns(formatted) == [(role, text)]:
                return formatted, len(header), len(header) + len(body)
        except ValueError:
            continue
    raise ValueError("the turn cannot be written so that it reads back")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, turn, role, formatted, text_start and text_end.

    A conversation's text is its ``formatted`` values in the order of turn, role and
    formatted, which also settles ties. ``turns`` needs conv_id, turn, role and text; other
    columns are ignored. Null roles and texts are empty ones; repeated rows stay.
    """

    def formatted(batches):
        import pyarrow as pa

        for batch in batches:
            roles = [r or "" for r in batch["role"].to_pylist()]
            rows = [format_turn(r, t or "") for r, t in zip(roles, batch["text"].to_pylist())]
            texts, starts, ends = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array(roles, pa.string()),
                 pa.array(texts, pa.string()), pa.array(starts, pa.int32()),
                 pa.array(ends, pa.int32())],
                names=["conv_id", "turn", "role", "formatted", "text_start", "text_end"])

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        "role", "text").mapInArrow(formatted, FORMATTED)


class Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int, trained: str) -> None:
        self.chars += len(formatted)
        for role, text in read_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
            if role == trained:
                learned = unescape(formatted[start:end])
                self.loss_chars += len(learned)
                self.loss.update(learned.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


def read_back(formatted: DataFrame, trained: str = "assistant") -> DataFrame:
    """Parse formatted conversations: number of turns, digest of all turns, length and digest
    of the text that is trained on (the ``trained`` role's), and length of the whole.

    A digest over a conversation needs its turns one after the other, so each conversation is
    streamed through one task, which holds a batch of turns at a time.
    """

    def digests(batches):
        import pyarrow as pa

        def table(rows):
            names = [c.split()[0] for c in DIGESTS.split(", ")]
            kinds = [pa.string() if "sha256" in n else pa.int64() for n in names]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=names)

        now = None
        for batch in batches:
            done = []
            columns = (batch[c].to_pylist() for c in ("conv_id", "formatted", "text_start", "text_end"))
            for conv_id, text, start, end in zip(*columns):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = Digest(conv_id)
                now.add(text, start, end, trained)
            if done:
                yield table(done)
        if now is not None:
            yield table([now.row()])

    return (formatted.repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "formatted")
            .select("conv_id", "formatted", "text_start", "text_end").mapInArrow(digests, DIGESTS))
