"""Conversations as training text that reads back exactly.

A turn is written as

    ### role: text
    </turn>

on lines of its own. `###` and `</turn>` are control strings. Where a text or
role holds one, it gets a backslash in front (after those it already has), so a
control string without a backslash before it always belongs to the template.
Reading back takes one backslash away.

Each turn is parsed again as soon as it is written and compared with its source;
what does not come back the same is escaped until it does. Turns are streamed
in order, so a conversation of any length passes through without being held.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import encoded

OPEN, CLOSE = "### ", "\n</turn>\n"
CONTROL = re.compile(r"(\\*)(###|</turn>)")
#: A colon or line break in a role would end it early.
ROLE = {"\\": "\\\\", ":": "\\c", "\n": "\\n"}
ROLE_BACK = {"\\\\": "\\", "\\c": ":", "\\n": "\n"}


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def parse_turn(written: str) -> tuple[str, str, int, int] | None:
    """Role, text, and where the text as written starts and ends; None if `written` is not exactly one turn."""
    colon = written.find(": ")
    if not written.startswith(OPEN) or colon < 0:
        return None
    start, end = colon + 2, written.find(CLOSE, colon + 2)
    if end < 0 or end + len(CLOSE) != len(written) or any(not m[1] for m in CONTROL.finditer(written[len(OPEN) : end])):
        return None
    role = re.sub(r"\\[\\cn]", lambda m: ROLE_BACK[m[0]], unescape(written[len(OPEN) : colon]))
    return role, unescape(written[start:end]), start, end


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn as written, and where its text starts and ends there."""
    head = "".join(ROLE.get(c, c) for c in role)
    for name, body in ((head, text), (head, escape(text)), (escape(head), escape(text))):
        written = f"{OPEN}{name}: {body}{CLOSE}"
        found = parse_turn(written)
        if found and found[:2] == (role, text):
            return written, *found[2:]
    raise ValueError(f"a turn of role {role!r} does not read back")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Write each turn of `conversations`(conv_id, turn, role, text).

    Returns conv_id, position (from 0, in the order of turn), written, loss_start
    and loss_end. A conversation's training text is what its turns have in
    `written`, one after the other. Loss counts for characters loss_start to
    loss_end of an assistant's turn; both are 0 for other turns. A NULL text or
    role is empty. Rows with the same turn, or none (these come first), are
    ordered by role and text. Turns of a conversation stay in order in one partition.
    """

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, position = None, 0
        for frame in frames:
            rows = []
            for conv, named, role, text in zip(frame["conv"], frame["named"], frame["role"], frame["text"]):
                position = position + 1 if (conv, named) == last else 0
                last = conv, named
                written, start, end = write_turn(role, text)
                rows.append((conv, named, position, written, *((start, end) if role == "assistant" else (0, 0))))
            yield pd.DataFrame(rows, columns=["conv", "named", "position", "written", "loss_start", "loss_end"])

    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv"),
        F.col("conv_id").isNotNull().alias("named"),
        "turn",
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")),
    )
    turns = turns.repartition("conv", "named").sortWithinPartitions("conv", "named", "turn", "role", "text")
    written = turns.mapInPandas(run, "conv long, named boolean, position long, written string, loss_start long, loss_end long")
    return written.select(F.when(F.col("named"), F.col("conv")).alias("conv_id"), "position", "written", "loss_start", "loss_end")


def read_back(formatted: DataFrame) -> DataFrame:
    """One row for each conversation that `format_turns` wrote, from parsing its training text.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break of each
    turn), loss_chars and loss_sha256 (the text that loss counts for, unescaped)
    and formatted_chars.
    """

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for frame in frames:
            done = []
            for conv, named, position, written, start, end in frame.itertuples(index=False):
                if position == 0:
                    done += [now] if now else []
                    now = [conv, named, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, *_ = parse_turn(written)
                loss = unescape(written[start:end])
                now[2] += 1
                now[3].update(encoded(f"{role}\n{text}\n"))
                now[4] += len(loss)
                now[5].update(encoded(loss))
                now[6] += len(written)
            yield digests(done)
        yield digests([now] if now else [])

    def digests(rows: list) -> pd.DataFrame:
        rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
        return pd.DataFrame(rows, columns=["conv", "named", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    turns = formatted.select(
        F.coalesce("conv_id", F.lit(0)).alias("conv"), F.col("conv_id").isNotNull().alias("named"), "position", "written", "loss_start", "loss_end"
    )
    schema = "conv long, named boolean, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    found = turns.mapInPandas(run, schema)
    return found.select(F.when(F.col("named"), F.col("conv")).alias("conv_id"), *found.columns[2:])
