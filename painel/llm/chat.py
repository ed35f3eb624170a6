"""Chat conversations as training text, with a grammar that can be read back.

A turn is rendered as ``<|im_start|>role``, a line break, its text,
``<|im_end|>`` and a line break.  The grammar is regular, so a deterministic
parser recovers the turns from the text alone.  Every turn is parsed back when
it is rendered.  If a text holds something that the parser takes for its own
control strings, that is escaped, until the recovered turn equals the source.

Escaping puts a bar ``|`` after the ``<`` of everything that looks like ``<|``
followed by any number of bars; reading back takes one away.  So no text can
imitate a control string, and texts that were escaped before stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(?P<role>[^\n]*)\n(?P<text>.*?)<\|im_end\|>\n", re.DOTALL)
CONTROL = re.compile(r"<\|(?!\|)")
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Texts without ``<|`` stay as they are."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def _role(role: str) -> str:
    """Line breaks end a role, so they are written as two characters."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """The turns of a rendered text: role, text, and where the text as written
    starts and ends.  Anything that doesn't follow the grammar raises ``ValueError``."""
    turns, at = [], 0
    while at < len(text):
        m = TURN.match(text, at)
        if not m or CONTROL.search(m["role"]) or CONTROL.search(m["text"]):
            raise ValueError(f"no turn at character {at}")
        turns.append((_plain_role(m["role"]), unescape(m["text"]), m.start("text"), m.end("text")))
        at = m.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn that parses back to exactly this role and text."""
    written = role, text
    for attempt in (lambda: written, lambda: (_role(role), escape(text))):
        r, t = attempt()
        out = f"{START}{r}\n{t}{END}\n"
        try:
            if [x[:2] for x in parse(out)] == [(role, text)]:
                return out
        except ValueError:
            pass
    raise ValueError("a turn doesn't survive the round trip")


def format_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The rendered turns; a conversation's text is theirs in the order of ``turn``.

    Returns the id and turn columns, ``formatted``, and ``loss_start`` and
    ``loss_end``: the characters of ``formatted`` that a model learns to write,
    which are the assistant's texts; both are null for other turns.  Null roles
    and texts count as empty.  Other columns are left out, and repeated rows
    are turns of their own.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [render(r, t) for r, t in zip(batch["role"], batch["text"])]
            found = [parse(x)[0] for x in out]
            learned = [(f[2], f[3]) if f[0] == LEARNED_ROLE else (None, None) for f in found]
            yield pd.DataFrame({"id": batch["id"], "turn": batch["turn"], "formatted": out,
                                "loss_start": pd.array([a for a, _ in learned], "Int64"), "loss_end": pd.array([b for _, b in learned], "Int64")})

    given = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    kinds = [turns.schema[c].dataType.simpleString() for c in (id_col, turn_col)]
    out = given.mapInPandas(run, f"id {kinds[0]}, turn {kinds[1]}, formatted string, loss_start long, loss_end long")
    return out.withColumnsRenamed({"id": id_col, "turn": turn_col})


def read_back(formatted: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Parse the formatted conversations again and describe each one.

    Returns the id, ``n_turns``, ``turns_sha256`` (of role, line break, text,
    line break per turn), ``loss_chars`` and ``loss_sha256`` (of all text under
    the loss mask, as the source had it), and ``formatted_chars``.  Turns are
    streamed in order, equal numbers by their text, nulls first, so even a very
    long conversation is never held whole.
    """
    kind = formatted.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, state, done = None, None, []

        def close() -> tuple:
            n, sha, loss, loss_sha, size = state
            return now, n, sha.hexdigest(), loss, loss_sha.hexdigest(), size

        for batch in batches:
            for conv, text, masked in zip(batch["id"], batch["formatted"], batch["masked"]):
                conv = None if pd.isna(conv) else conv
                if state is None or conv != now:
                    if state:
                        done.append(close())
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, plain, start, end in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{plain}\n".encode())
                    if masked:
                        learned = unescape(text[start:end])
                        state[2] += len(learned)
                        state[3].update(learned.encode())
                state[4] += len(text)
            yield pd.DataFrame(done, columns=names)
            done = []
        if state:
            yield pd.DataFrame([close()], columns=names)

    rows = formatted.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), "formatted", F.col("loss_start").isNotNull().alias("masked"))
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "formatted")
    out = rows.mapInPandas(run, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return out.withColumnRenamed("id", id_col)
