"""Chat formatting whose output reads back as the turns that went in.

A turn is rendered as ``<s>[INST]role[/INST]text</s>``.  A deterministic
parser reads every rendered turn again; if the role or the text differs from
the source, because it holds control strings of its own, it is escaped and
rendered anew.  Escaping puts a backslash behind the bracket that opens a
control string (``<\\/s>``), one more if there are some already, and reading
takes one away, so any text survives.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, OPEN, CLOSE, END = "<s>", "[INST]", "[/INST]", "</s>"
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"(<\\*)(?=/?s>)|(\[\\*)(?=/?INST\])")
_ESCAPED = re.compile(r"(?<=<)\\(?=\\*/?s>)|(?<=\[)\\(?=\\*/?INST\])")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def parse_turn(rendered: str, at: int = 0) -> tuple[str, str, int, int]:
    """Role, text, and where the text's rendered form begins and ends, of the turn at ``at``."""
    role_at = at + len(START + OPEN)
    if not rendered.startswith(START + OPEN, at):
        raise ValueError(f"no turn begins at character {at}")
    role_end = rendered.index(CLOSE, role_at)
    text_at = role_end + len(CLOSE)
    text_end = rendered.index(END, text_at)
    return unescape(rendered[role_at:role_end]), unescape(rendered[text_at:text_end]), text_at, text_end


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text begins and ends in it."""
    for put in (lambda x: x, escape):
        rendered = f"{START}{OPEN}{put(role)}{CLOSE}{put(text)}{END}"
        *read, begin, end = parse_turn(rendered)
        if read == [role, text] and end + len(END) == len(rendered):
            return rendered, begin, end
    raise ValueError("the turn can't be rendered reversibly")


_TURN = "struct<formatted string, loss_start int, loss_end int>"


def format_turns(df: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """Add ``formatted``, ``loss_start`` and ``loss_end`` to every turn.

    A conversation's formatted text is that of its turns, joined in order.
    The loss span, in code points of the turn's own text, covers what a model
    learns to write: the texts of assistant turns.  Other turns have an empty
    span.  A null role or text counts as empty.  Columns already named like
    the added ones are replaced.
    """

    def render(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for roles, texts in batches:
            out = []
            for who, said in zip(roles.to_pylist(), texts.to_pylist()):
                rendered, begin, end = render_turn(who or "", said or "")
                out.append((rendered, begin, end if who == LEARNED_ROLE else begin))
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                ["formatted", "loss_start", "loss_end"])

    turn = F.arrow_udf(render, _TURN)(df[role], df[text])
    kept = [df[c] for c in df.columns if c not in ("formatted", "loss_start", "loss_end")]
    return df.select(*kept, turn.alias("__turn")).select("*", "__turn.*").drop("__turn")


_SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long")


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its formatted text says.

    Takes ``conv_id``, ``turn``, ``formatted``, ``loss_start`` and
    ``loss_end``.  Turns that share a number follow in the order of their
    formatted text.  Rows stream through in order, so a conversation of any
    length takes the memory of a batch.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _SUMMARY.split(", ")]
        types = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]))
        current, begun, done = None, False, []
        turns = loss = None
        n = loss_chars = chars = 0
        for batch in batches:
            for conv, rendered, begin, end in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "formatted", "loss_start", "loss_end"))):
                if not begun or conv != current:
                    if begun:
                        done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    current, begun, turns, loss = conv, True, hashlib.sha256(), hashlib.sha256()
                    n = loss_chars = chars = 0
                role, text, _, _ = parse_turn(rendered)
                learned = unescape(rendered[begin:end])
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(learned), chars + len(rendered)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], types)
                done = []
        if begun:
            done = [(current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)]
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], types)

    return (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(summarize, _SUMMARY))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and summarize each from its formatted text."""
    return read_back(format_turns(conversations))
