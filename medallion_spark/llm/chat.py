"""Chat formatting: conversations as training windows with a token budget and a loss mask.

Turns get a running total of tokens over their conversation.  The totals cut it into spans
of whole turns that fit the budget; arithmetic on the totals does it, so no task walks
through a conversation from its start, and a conversation that holds a third of all turns
is dealt out like any other rows.  Every later window repeats the system turn and a limited
history before its own turns.  The loss mask covers assistant texts where they first
appear; repeated ones are context only.

Turns are marked as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Inside roles and texts a
backslash after the ``<`` keeps strings that look like such a mark from being one;
``unescape`` undoes it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion_spark.llm.token_counts import count_tokens
from medallion_spark.session import checkpoint_root

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
_LOSS_ROLE = "assistant"
#: Tokens allowed for the marks of a turn.
_MARK_TOKENS = 4


def escape(text: str) -> str:
    """Adds a backslash between ``<`` and ``|``, also where backslashes stand there already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of formatted turns."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _running_totals(rows: DataFrame) -> DataFrame:
    """Adds ``place`` and ``before``: turns and tokens before a turn in its conversation, and
    ``system``: the tokens of the system turn that the conversation starts with, else 0.

    Rows are dealt by ranges of (conversation, turn).  Each task totals its own range, and
    the ranges of a conversation are then put one after another.
    """
    schema = rows.select("conv_id", "role", "text", "tokens").schema
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conversation, place, before = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            places, befores = [], []
            for own, tokens in zip(batch.column("conv_id").to_pylist(), batch.column("tokens").to_pylist()):
                if own != conversation:
                    conversation, place, before = own, 0, 0
                places.append(place)
                befores.append(before)
                place, before = place + 1, before + tokens
            yield pa.record_batch([*[batch.column(f.name) for f in schema], pa.array([part] * len(places), pa.int32()),
                                   pa.array(places, pa.int64()), pa.array(befores, pa.int64())],
                                  names=[*schema.names, "part", "place", "before"])

    sorted_rows = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    numbered = sorted_rows.mapInArrow(total, f"{kinds}, part int, place bigint, before bigint").checkpoint()
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = earlier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opening = F.max(F.when((F.col("place") == 0) & (F.col("role") == "system"), F.col("tokens")))
    parts = numbered.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("_n"), F.sum("tokens").alias("_t"),
                                                    opening.alias("_s"))
    parts = parts.select("conv_id", "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_place"),
                         F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"),
                         F.coalesce(F.first("_s").over(whole), F.lit(0)).alias("system"))
    return numbered.join(parts, ["conv_id", "part"]).select(
        "conv_id", "role", "text", "tokens", (F.col("place") + F.col("_place")).alias("place"),
        (F.col("before") + F.col("_before")).alias("before"), "system")


_WRITTEN = "text string, fresh_from int, loss array<struct<start: int, end: int>>"


def _write(windows: pa.Array) -> pa.Array:
    """Formats the turns of each window: text, where its own turns begin, and the loss spans."""
    out = []
    for turns in windows.to_pylist():
        pieces, size, fresh_from, loss = [], 0, None, []
        for turn in turns:
            role, text = escape(turn["role"]), escape(turn["text"])
            if turn["fresh"] and fresh_from is None:
                fresh_from = size
            begin = size + len(START) + len(role) + len(SEPARATOR)
            if turn["fresh"] and turn["role"] == _LOSS_ROLE and text:
                loss.append({"start": begin, "end": begin + len(text)})
            pieces += START, role, SEPARATOR, text, END
            size = begin + len(text) + len(END)
        out.append({"text": "".join(pieces), "fresh_from": fresh_from, "loss": loss})
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(out, pa.struct([("text", pa.string()), ("fresh_from", pa.int32()), ("loss", pa.list_(span))]))


def format_windows(turns: DataFrame, tokenizer: str, budget: int = BUDGET_TOKENS,
                   history: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (rising along the conversation), ``text``,
    ``fresh_from`` (the offset of the window's own turns after repeated ones) and ``loss``
    (spans of the text that train the model).  Offsets count code points.

    A window takes at most ``budget`` tokens, unless a single turn is longer: it is never cut
    and forms its own window.  If the conversation starts with a system turn, every later
    window repeats it.  Of the tokens that it leaves, up to ``history``, but no more than half,
    go to earlier whole turns and the others to the window's own turns.  A long turn displaces
    first the history, then the system turn.  A system turn of more than seven eighths of the
    budget is not repeated.

    Null roles and texts count as empty.  Turns follow their number, then role and text;
    null numbers come first, and repeated rows are separate turns.  Rows without a
    conversation belong to none and are left out.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    escaped = F.regexp_replace("text", r"<(\\*)\|", r"<$1\\|")
    rows = _running_totals(rows.withColumn("tokens", count_tokens(spark, tokenizer)(escaped) + _MARK_TOKENS))
    rows = rows.withColumn("system", F.when(8 * F.col("system") <= 7 * budget, F.col("system")).otherwise(0))
    repeats = (F.col("place") == 0) & (F.col("system") > 0)
    left = budget - F.col("system")
    past = F.least(F.lit(history), F.floor(left / 2))
    # Even spans hold the turns that lie within one stretch of the room for own turns, odd spans the turn across two.
    stretch = lambda at: F.floor(at / (left - past))
    at = F.col("before") - F.col("system")
    crosses = stretch(at + F.col("tokens") - 1) > stretch(at)
    rows = rows.withColumns({
        "before": at, "window": F.when(repeats, 0).otherwise(2 * stretch(at) + crosses.cast("int"))}).checkpoint()

    spans = rows.groupBy("conv_id", "window").agg(
        F.min("place").alias("_first"), F.min("before").alias("_start"), F.sum("tokens").alias("_size"),
        F.max("system").alias("_system"))
    spans = spans.withColumn("_system", F.when(F.col("_system") + F.col("_size") <= budget, F.col("_system")).otherwise(0))
    own = rows.select("conv_id", "window", "place", "role", "text", F.lit(True).alias("fresh"))
    system = rows.where(repeats).select("conv_id", "place", "role", "text")
    repeated_system = spans.where("_first > 0 and _system > 0").join(system, "conv_id").select(
        "conv_id", "window", "place", "role", "text", F.lit(False).alias("fresh"))
    reach = F.explode(F.sequence(F.col("window"), 2 * stretch(F.col("before") + past) + 1))
    fits = F.col("_start") - F.col("before") <= F.least(F.col("_past"), budget - F.col("_size") - F.col("_system"))
    repeated_turns = (
        rows.where((F.col("tokens") <= past) & ~repeats)
        .withColumns({"_own": F.col("window"), "_past": past}).withColumn("window", reach).where("window > _own")
        .join(spans, ["conv_id", "window"]).where(fits)
        .select("conv_id", "window", "place", "role", "text", F.lit(False).alias("fresh")))
    windows = (own.unionAll(repeated_system).unionAll(repeated_turns).groupBy("conv_id", "window")
               .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text", "fresh"))).alias("turns")))
    return windows.select("conv_id", "window", F.arrow_udf(_write, _WRITTEN)("turns").alias("_w")).select("conv_id", "window", "_w.*")


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read from their text and loss spans.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline per
    turn), ``loss_chars`` and ``loss_sha256`` (texts under the loss mask) and
    ``formatted_chars``.  Windows stream through a task in order; only digests stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, done = None, []
        for batch in batches:
            for window in batch.to_pylist():
                if current is None or current[0] != window["conv_id"]:
                    if current:
                        done.append(current)
                    current = [window["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = window["text"]
                for role, said in parse(text[window["fresh_from"]:]):
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                for span in window["loss"]:
                    said = unescape(text[span["start"]:span["end"]])
                    current[3] += len(said)
                    current[4].update(said.encode())
                current[5] += len(text)
            if done:
                yield _digests(done, names)
                done = []
        if current:
            yield _digests([current], names)

    ordered = windows.withColumn("conv_id", F.col("conv_id").cast("bigint")).repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "window").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
             "formatted_chars bigint")


def _digests(rows: list[list], names: list[str]) -> pa.RecordBatch:
    finished = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
    return pa.record_batch([pa.array(c) for c in zip(*finished)], names=names)
