"""Reply trees as training conversations: pick the best root-to-leaf paths and format them.

Self-joins double the reach of each message's link to its ancestors, so a path of n messages
takes about log2(n) joins to rank and as many to list, and no tree is gathered in one place.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import record_batches, saved

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that models or this template read as control strings: an opening character and the rest.
_RESERVED = r"(?=\||/?s>|/?INST\])"
_ESCAPE, _UNESCAPE = re.compile(r"([<\[])(\\*)" + _RESERVED), re.compile(r"([<\[])\\(\\*)" + _RESERVED)
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Put a backslash into each control string; those that hold backslashes already get one more."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]], learned_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans whose text a model should learn to write."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learned_role:
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` root-to-leaf paths of each tree with the best mean score, message by message.

    ``messages`` has ``tree_id, message_id, parent_id, score``. Returns ``tree_id, path`` (the
    leaf's id), ``branch`` (1 is best; ties go to the smaller leaf id), ``place`` from 0 at the
    root, and ``message_id``. Repeated message ids count once, NULL scores as 0, replies to
    unknown messages as roots. Messages that reply to each other in a circle have no root and are
    left out.
    """
    nodes = saved(messages.groupBy("message_id").agg(
        F.min(F.struct("tree_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))).alias("m")
    ).select("message_id", "m.*"), "messages")
    known = nodes.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    jump = saved(nodes.join(known, "parent_id", "left").select(
        "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), "score", F.lit(1).cast("long").alias("steps")), "jumps")
    jumps, most = [jump], nodes.count().bit_length() + 1
    while len(jumps) <= most and not jump.where("up IS NOT NULL").isEmpty():
        above = jump.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("steps").alias("further"))
        further = jump.where("up IS NOT NULL").join(above, "up").select(
            "message_id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("steps") + F.col("further")).alias("steps"))
        jump = saved(jump.where("up IS NULL").unionByName(further), "jumps")
        jumps.append(jump)
    parents = nodes.select(F.col("parent_id").alias("message_id")).where("message_id IS NOT NULL").distinct()
    leaves = jump.where("up IS NULL").join(parents, "message_id", "left_anti").join(nodes.select("message_id", "tree_id"), "message_id")
    rank = Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("steps")), "message_id")
    chosen = leaves.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches)
    path = chosen.select("tree_id", F.col("message_id").alias("path"), "branch", (F.col("steps") - 1).alias("place"), "message_id")
    for k in reversed(range(len(jumps) - 1)):
        ups = jumps[k].where("up IS NOT NULL").select("message_id", "up")
        path = path.unionByName(path.join(ups, "message_id").select(
            "tree_id", "path", "branch", (F.col("place") - (1 << k)).alias("place"), F.col("up").alias("message_id")))
        path = saved(path, "paths")
    return path


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best paths of each reply tree as one conversation each.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. Returns ``tree_id,
    branch, n_turns, formatted`` and ``loss_spans``, the start and end (in code points) of each
    assistant text in ``formatted``. NULL roles and texts count as empty. Control strings inside
    roles and texts are escaped, and ``read_turns`` gives the originals back.
    """
    schema = pa.schema([("tree_id", pa.int64()), ("branch", pa.int32()), ("n_turns", pa.int64()), ("formatted", pa.string()),
                        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def run(batches):
        def rows():
            for batch in batches:
                for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                    turns = [(t["role"], t["text"]) for t in row["turns"]]
                    formatted, spans = format_turns(turns)
                    yield row["tree_id"], row["branch"], len(turns), formatted, [{"start": a, "end": b} for a, b in spans]

        yield from record_batches(rows(), schema)

    said = messages.groupBy("message_id").agg(F.min(F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])).alias("said"))
    turns = best_paths(messages, branches).join(said, "message_id").select("tree_id", "branch", F.struct("place", "said.role", "said.text").alias("turn"))
    turns = turns.groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    kinds = "tree_id long, branch int, n_turns long, formatted string, loss_spans array<struct<start:long,end:long>>"
    return turns.select(F.col("tree_id").cast("long"), "branch", "turns").mapInArrow(run, kinds)


def thread_messages(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations ``(conv_id, turn, role, text)``: each row replies to the one before.

    Rows follow each other by turn; those without a turn come last, equal turns are ordered by
    role and text. Repeated rows stay separate turns.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = rows.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
    key = lambda place: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), place.cast("string"))
    parent = F.when(F.col("place") > 1, key(F.col("place") - 1))
    return placed.select(F.col("conv_id").alias("tree_id"), key(F.col("place")).alias("message_id"), parent.alias("parent_id"), "role", "text", F.lit(1.0).alias("score"))
