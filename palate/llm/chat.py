"""Formatting conversations as packed prefix trees.

Conversations that begin alike share their first turns.  Sorted by their turns, they
form a tree in depth-first order: each conversation adds only the turns that the one
before it does not have.  Every turn is encoded once, with the position ids that its
tokens have in the conversation and the intervals of the stream that hold its ancestors,
which are all that it may attend to beside itself.

Partitions are streams of their own, so a turn shared across a partition's edge appears
once in each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palate.llm.packing import TextEncoder
from palate.llm.tables import bound_batches, saved

TURN_END = "</turn>\n"
CONTROL = r"(\\|###|</turn>)"
LEARNED_ROLE = "assistant"
# Cannot occur in escaped texts, so that no text is encoded as the vocabulary's end of text.
NEVER = "x</turn>"
# Tokens of a stream that are looked up together when it is read back.
REGION = 512


def escape(text: Column) -> Column:
    """The text with a backslash before every backslash and control string."""
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, path, turns`` per conversation of ``turns`` (conv_id, turn, role, text).

    Turns are in order of ``turn``, nulls first, ties by role and text; null roles and
    texts are empty.  ``path`` has one digest per turn.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def lay_out(turn: Column) -> Column:
        header = F.concat(F.lit("### "), escape(turn["role"]), F.lit(":\n"))
        return F.struct(
            turn["role"].alias("role"),
            F.concat(header, escape(turn["text"]), F.lit(TURN_END)).alias("formatted"),
            F.length(header).alias("header"),
        )

    shaped = grouped.select("conv_id", F.transform("turns", lay_out).alias("turns"))
    path = F.transform("turns", lambda t: F.md5(F.concat(t["header"].cast("string"), t["formatted"]).cast("binary")))
    return shaped.select("conv_id", path.alias("path"), "turns")


_INTERVAL = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_SCHEMA = pa.schema([
    ("stream", pa.int32()), ("start", pa.int64()), ("ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())),
    ("attends", pa.list_(_INTERVAL)), ("learned", _INTERVAL), ("role", pa.string()), ("formatted", pa.string()),
    ("text_start", pa.int64()), ("text_end", pa.int64()), ("ends_path", pa.string()),
])
NODES = (
    "stream int, start long, ids array<int>, position_ids array<int>, attends array<struct<start: long, end: long>>, "
    "learned struct<start: long, end: long>, role string, formatted string, text_start long, text_end long, ends_path string"
)


@lru_cache(maxsize=1)
def _encoder(ranks_file: str) -> TextEncoder:
    return TextEncoder(ranks_file, end_of_text=NEVER)


def _with_interval(intervals: tuple, start: int, end: int) -> tuple:
    """The intervals and one after them, joined to the last if they touch."""
    if intervals and intervals[-1][1] == start:
        return (*intervals[:-1], (intervals[-1][0], end))
    return (*intervals, (start, end))


def _tree(ranks_file: str) -> Callable:
    """Gives the turns of sorted conversations in depth-first order."""

    def walk(batches):
        encoder = _encoder(ranks_file)
        path: list[str] = []
        # Per open turn: the intervals up to its end, and the position after it.
        stack: list[tuple[tuple, int]] = []
        place = 0
        for batch in batches:
            rows, parts, nodes = batch.to_pylist(), [], []
            for row in rows:
                row["shared"] = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(row["path"], path)))
                path = row["path"]
                for turn in row["turns"][row["shared"] :]:
                    text_end = len(turn["formatted"]) - len(TURN_END)
                    parts += [turn["formatted"][: turn["header"]], turn["formatted"][turn["header"] : text_end], TURN_END]
            encoded = iter(encoder.encode(pa.array(parts, pa.string()), 0).to_pylist())
            for row in rows:
                del stack[row["shared"] :]
                for turn in row["turns"][row["shared"] :]:
                    header, text, closing = (next(encoded)[:-1] for _ in range(3))
                    intervals, position = stack[-1] if stack else ((), 0)
                    ids = header + text + closing
                    first, end = place + len(header), place + len(ids)
                    learned = {"start": first, "end": first + len(text)} if turn["role"] == LEARNED_ROLE else None
                    nodes.append({
                        "stream": row["stream"],
                        "start": place,
                        "ids": ids,
                        "position_ids": range(position, position + len(ids)),
                        "attends": [{"start": a, "end": b} for a, b in intervals],
                        "learned": learned,
                        "role": turn["role"],
                        "formatted": turn["formatted"],
                        "text_start": turn["header"],
                        "text_end": len(turn["formatted"]) - len(TURN_END),
                        "ends_path": None,
                    })
                    stack.append((_with_interval(intervals, place, end), position + len(ids)))
                    place = end
                if row["shared"] < len(row["turns"]):
                    nodes[-1]["ends_path"] = row["name"]
            yield pa.RecordBatch.from_pylist(nodes, schema=_SCHEMA)

    return walk


def pack_conversations(turns: DataFrame, ranks_file: str) -> tuple[DataFrame, DataFrame]:
    """The packed turns (columns as in ``NODES``) and ``conv_id, path_name`` per conversation.

    ``ranks_file`` holds the vocabulary.  ``start`` and the intervals count the tokens of a
    turn's stream.  A turn attends to the intervals ``attends`` and to itself; ``learned``
    is the interval that the loss covers, null outside learned roles.  ``text_start`` and
    ``text_end`` bound the message inside ``formatted``, in code points.  A turn with
    ``ends_path`` is the last one of the conversations of that name.  Equal conversations
    are packed once.
    """
    bound_batches(turns.sparkSession)
    shaped = saved(
        conversations(turns).withColumn("name", F.sha2(F.array_join("path", ""), 256)), "conversations"
    )
    distinct = shaped.groupBy("name").agg(F.first("path").alias("path"), F.first("turns").alias("turns"))
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    packed = ordered.withColumn("stream", F.spark_partition_id()).mapInArrow(_tree(ranks_file), NODES)
    return saved(packed, "packed-turns"), shaped.select("conv_id", F.col("name").alias("path_name"))


def read_back(nodes: DataFrame) -> DataFrame:
    """``path_name, turns`` of every packed conversation, from what its last turn attends to."""
    own = F.array(F.struct("start", (F.col("start") + F.size("ids")).alias("end")))
    spans = nodes.where("ends_path IS NOT NULL").select(
        F.col("ends_path").alias("path_name"), "stream", F.explode(F.concat("attends", own)).alias("span")
    )
    regions = F.sequence(F.floor(F.col("span.start") / REGION), F.floor((F.col("span.end") - 1) / REGION))
    spans = spans.withColumn("region", F.explode(regions))
    text = F.substring("formatted", F.col("text_start") + 1, F.col("text_end") - F.col("text_start"))
    turn = F.struct(
        F.col("position_ids")[0].alias("position"),
        "role",
        unescape(text).alias("text"),
        F.col("learned").isNotNull().alias("learned"),
        F.length("formatted").alias("length"),
    )
    texts = nodes.select("stream", F.floor(F.col("start") / REGION).alias("region"), "start", turn.alias("turn"))
    inside = (F.col("start") >= F.col("span.start")) & (F.col("start") < F.col("span.end"))
    return spans.join(texts, ["stream", "region"]).where(inside).groupBy("path_name").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
