r"""Format conversations as training windows of a limited token budget.

Prefix sums of the turns' sizes cut a conversation into spans of whole turns.  The
room of a window is the budget less the conversation's system turn and the history.
Turns that start and end within the same stretch of that length share a window; one
that crosses into the next stretch joins the turns there if all fit, or stands alone.
So every window is found from the sums alone, wherever its turns are stored.

Every window begins with the system turn and repeats the turns that began up to
``HISTORY`` tokens before it, as far as they fit, so that answers keep their context.
Repeated turns never count for the loss; of the others, the assistants' texts do.  A
window only exceeds the budget if the system turn and a single other turn do.

The template writes a turn as ``<|role|>``, its text and ``<|end|>``, each on
lines of their own.  Inside roles and texts ``\`` becomes ``\\`` and ``|``
becomes ``\p``, so no text can pass for a mark, and reading back is exact.

The sums are taken in parts of a conversation, so a very long one is spread
over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.sums import running_total
from pluvio.llm.words import count_words
from pluvio.session import stage_table

BUDGET = 2048
HISTORY = 256
TOKENS_PER_TURN = 4
TURNS_PER_PART = 1000

_TURN = re.compile(r"<\|([^|]*)\|>\n([^|]*)\n<\|end\|>\n")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("|", "\\p")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "p" else m[1], text)


def format_turns(turns: list[tuple[str, str, bool]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of ``(role, text, repeated)`` turns, and the code points
    from begin to end of each text that counts for the loss."""
    parts, spans, at = [], [], 0
    for role, text, repeated in turns:
        head, body = f"<|{escape(role)}|>\n", escape(text)
        if role == "assistant" and not repeated:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}\n<|end|>\n")
        at += len(parts[-1])
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


_SPAN = T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType())])
_WINDOW = T.StructType([
    T.StructField("formatted", T.StringType()),
    T.StructField("loss", T.ArrayType(_SPAN)),
    T.StructField("n_repeated", T.IntegerType()),
])


@F.pandas_udf(_WINDOW)
def _format(windows: pd.Series) -> pd.DataFrame:
    out = []
    for turns in windows:
        rows = [(t["role"], t["text"], t["repeated"]) for t in turns]
        text, spans = format_turns(rows)
        out.append((text, [{"begin": a, "end": b} for a, b in spans], sum(r[2] for r in rows)))
    return pd.DataFrame(out, columns=["formatted", "loss", "n_repeated"])


def _spans(sizes: DataFrame, budget: int, history: int) -> DataFrame:
    """``sizes`` (``conv_id``, ``start``, ``size``, ``system_size``) with the ``window`` of each turn."""
    room = F.greatest(budget - history - F.col("system_size"), F.lit(1))
    stretch, last = F.floor(F.col("start") / room), F.floor((F.col("start") + F.col("size") - 1) / room)
    placed = sizes.withColumn("room", room).withColumn("window", 2 * stretch + (last > stretch).cast("long"))
    next_window = 2 * F.floor((F.col("start") + F.col("size")) / F.col("room"))
    crossing = placed.where("window % 2 = 1").withColumn("next_window", next_window)
    shared = placed.where("window % 2 = 0").groupBy("conv_id", F.col("window").alias("next_window")).agg(F.sum("size").alias("taken"))
    settled = crossing.join(shared, ["conv_id", "next_window"], "left").withColumn(
        "window", F.when(F.col("size") + F.col("taken") <= F.col("room"), F.col("next_window")).otherwise(F.col("window"))
    )
    columns = ["conv_id", "window", "start", "size", "system_size"]
    return placed.where("window % 2 = 0").select(columns).unionAll(settled.select(columns))


def _repeated(spans: DataFrame, budget: int, history: int) -> DataFrame:
    """``conv_id``, ``window`` and ``start`` of the turns that windows repeat: the system
    turn, and those that began shortly before the window."""
    windows = spans.groupBy("conv_id", "window", "system_size").agg(F.min("start").alias("begin"), F.sum("size").alias("own")).where("begin > 0")
    system = windows.where("system_size > 0").select("conv_id", "window", F.lit(0).cast("long").alias("start"))
    if history < 1:
        return system
    reach = F.least(F.lit(history), budget - F.col("system_size") - F.col("own"))
    stretch = F.floor(F.col("begin") / history)
    near = windows.withColumn("reach", reach).select("*", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    turns = spans.where("start >= system_size").select("conv_id", "start", F.floor(F.col("start") / history).alias("stretch"))
    before = near.join(turns, ["conv_id", "stretch"]).where("start < begin AND start >= begin - reach")
    return system.unionAll(before.select("conv_id", "window", "start"))


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Callable[[str], Column] = count_words) -> DataFrame:
    """Training windows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (ascending, with gaps), ``formatted``,
    ``loss`` (spans in code points) and ``n_repeated``, the number of leading
    turns that repeat earlier ones.  Rows are ordered by ``turn``, ``role`` and
    ``text``, nulls first; rows that agree in all three are all kept.  A null
    role or text counts as empty.  ``tokens`` gives the size of a text column, in
    words by default; a turn takes ``TOKENS_PER_TURN`` more.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("size", tokens("text") + TOKENS_PER_TURN)
    part = F.floor(F.col("turn") / TURNS_PER_PART)
    placed = stage_table(running_total(rows, "conv_id", part, ["turn", "role", "text"], "size", "start").drop("turn"), "chat")
    systems = placed.where("start = 0 AND role = 'system'").select("conv_id", F.col("size").alias("system_size"))
    sizes = placed.select("conv_id", "start", "size").join(systems, "conv_id", "left").fillna(0, ["system_size"])
    spans = stage_table(_spans(sizes, budget, history), "chat")
    members = spans.select("conv_id", "window", "start", F.lit(False).alias("repeated")).unionAll(
        _repeated(spans, budget, history).withColumn("repeated", F.lit(True))
    )
    turn = F.struct("start", "role", "text", "repeated")
    grouped = members.join(placed.drop("size"), ["conv_id", "start"]).groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return grouped.select("conv_id", "window", _format("turns").alias("f")).select("conv_id", "window", "f.*")
