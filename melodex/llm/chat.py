"""Conversations as training texts of a bounded number of tokens.

A conversation becomes one text or, if it is longer than the token budget,
several windows cut between turns. Prefix sums of the turns' tokens say how
many turns fit. Each later window opens with the system turn and a few turns
that came before, as context. A loss mask covers the assistant's texts, each
in the first window that has it, so no target is learnt twice.

Turns are marked as ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break. Where a text itself holds ``<|``, a backslash
goes between the two characters, one more than there are already, so reading
back takes one away.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm.tokens import token_ids

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n([\s\S]*?)<\|im_end\|>\n")
BATCH_WINDOWS = 500


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class Turn:
    """``tokens`` counts the turn as it is written, marks and escapes included.

    A turn ends with a line break and the next opens with a sign. No token
    reaches across, so the tokens of a window are those of its turns.
    """

    role: str
    text: str
    tokens: int


def windows(turns: Iterable[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """(turns, number of leading turns shown before) of each window of one conversation.

    Holds no more turns than fit into a window and its history.
    """
    system: list[Turn] = []
    held: list[Turn] = []
    sums, new, shown = [0], 0, 0  # sums[i]: tokens of held[:i]; held[new:] is not shown yet
    for place, turn in enumerate(turns):
        if place == 0 and turn.role == "system":
            system = [turn]
            continue
        room = budget - sum(t.tokens for t in system)
        if len(held) > new and sums[-1] + turn.tokens > room:
            yield system + held, shown + new
            shown = len(system)
            # The latest turns repeat, as many as history allows and fit beside the next one.
            first = max(len(held) - history, bisect_left(sums, sums[-1] + turn.tokens - room))
            held = held[min(first, len(held)) :]
            sums, new = [0], len(held)
            for t in held:
                sums.append(sums[-1] + t.tokens)
        held.append(turn)
        sums.append(sums[-1] + turn.tokens)
    if len(held) > new or (system and not shown):
        yield system + held, shown + new


def marked(role: str, text: str) -> tuple[str, str]:
    """What opens a turn, and its escaped text; ``END`` closes it."""
    return f"{START}{escape_role(role)}\n", escape(text)


def formatted(turns: list[Turn], repeated: int) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text of a window and the spans of it that count for the loss."""
    parts, spans, at = [], [], 0
    for i, turn in enumerate(turns):
        head, body = marked(turn.role, turn.text)
        if turn.role == "assistant" and i >= repeated:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 2) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into training windows.

    Returns ``conv_id``, ``window`` from 0, ``text``, ``loss_spans`` (start
    and end characters in the text, end excluded) and ``repeated_turns``, the
    leading turns that an earlier window has. A turn longer than the budget
    has a window of its own with the system turn, the only kind that exceeds
    it. A NULL text or role is empty; an empty table gives no rows. Rows follow ``turn``, NULL first; rows that share one follow in
    order of role and text, and repeated rows are turns of their own.
    Conversations stream through their task turn by turn, so a very long one
    needs no more memory than a window.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Turn]]:
        encoder = token_ids(tokenizer)
        for batch in batches:
            ids, roles, texts = (batch.column(i).to_pylist() for i in (0, 2, 3))
            said = [(role or "", text or "") for role, text in zip(roles, texts)]
            written = encoder.joined(["".join(marked(*turn)) + END for turn in said])
            for conv, turn, data in zip(ids, said, written):
                yield conv, Turn(*turn, len(data) // 4)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for conv, members in groupby(counted(batches), itemgetter(0)):
            for number, (shown, repeated) in enumerate(windows((t for _, t in members), budget, history)):
                text, spans = formatted(shown, repeated)
                rows.append((conv, number, text, [{"start": a, "end": b} for a, b in spans], repeated))
                if len(rows) == BATCH_WINDOWS:
                    yield batch_of(rows)
                    rows = []
        if rows:
            yield batch_of(rows)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    names = ["conv_id", "window", "text", "loss_spans", "repeated_turns"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), span, pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(write, "conv_id long, window long, text string, loss_spans array<struct<start:long,end:long>>, repeated_turns long")
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted window."""
    return [(unescape_role(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


def conversation_digests(formatted_windows: DataFrame) -> DataFrame:
    """Read windows back and sum up each conversation, to compare it with its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over role, line break,
    text and line break of each turn, ``loss_chars`` and ``loss_sha256`` of the
    text under the loss mask, and ``formatted_chars`` of all windows. The
    windows must come as ``format_conversations`` leaves them, in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for conv, members in groupby(rows, itemgetter(0)):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, _, text, spans, repeated in members:
                for role, said in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for s in spans:
                    target = unescape(text[s["start"] : s["end"]])
                    loss.update(target.encode())
                    loss_chars += len(target)
                chars += len(text)
            out.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(out) == 10_000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted_windows.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
