"""Packing tokenized documents into fixed windows with almost no padding and few cuts.

1. A document longer than the window is cut into full windows and a remainder.
2. Remainders are counted by length class.  All combinations of up to four
   classes that fill a window are enumerated, and non-negative least squares
   finds how often to repeat each so that together they use up the histogram.
3. Repeat counts are rounded down to what the classes still hold.  Each repeat
   takes one document of each of its classes.  Because classes round lengths down,
   a combination always fills its window; the little that sticks out is cut off.
4. What is left over, and those ends, are laid end to end and cut at the window
   borders.  Only the last window may stay incomplete; it is split into windows
   whose lengths are powers of two, which need no padding.

Only the histogram and the plan, both bounded by the number of classes, pass
through the driver.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.ranking import running_totals
from offerlens.llm.text import checkpointed
from offerlens.llm.tokenizing import token_ids
from offerlens.session import materialize

#: Length classes in a window, and documents in a combination.
CLASSES, DEPTH = 64, 4


def combinations(total: int, depth: int, least: int = 1) -> list[tuple[int, ...]]:
    """All ascending tuples of at most ``depth`` numbers from ``least`` up whose sum is ``total``."""
    found = [(total,)] if total >= least else []
    if depth > 1:
        for first in range(least, total // 2 + 1):
            found += [(first, *rest) for rest in combinations(total - first, depth - 1, first)]
    return found


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The x >= 0 that minimises ``|a @ x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    free = np.zeros(len(x), bool)
    for _ in range(3 * len(x)):
        gradient = a.T @ (b - a @ x)
        gradient[free] = -np.inf
        if free.all() or gradient.max() <= tolerance * max(1.0, np.abs(b).max()):
            break
        free[gradient.argmax()] = True
        while free.any():
            best = np.zeros(len(x))
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if best[free].min() > 0:
                x = best
                break
            blocked = free & (best <= 0)
            x = x + (x[blocked] / np.maximum(x[blocked] - best[blocked], 1e-300)).min() * (best - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of length classes and how often to use each, never more than the histogram holds."""
    plan = []
    if histogram[1:].any():
        choices = combinations(CLASSES, DEPTH)[1:]
        uses = np.zeros((CLASSES, len(choices)))
        for k, choice in enumerate(choices):
            np.add.at(uses[:, k], list(choice), 1)
        repeats, left = non_negative_least_squares(uses, histogram.astype(float)), histogram.copy()
        for k in np.argsort(-repeats, kind="stable"):
            needed = uses[:, k].astype(np.int64)
            n = int(min(round(repeats[k]), (left[needed > 0] // needed[needed > 0]).min()))
            if n > 0:
                plan.append((choices[k], n))
                left -= n * needed
    return plan


def _split_last(total: int, window: int) -> list[int]:
    """Borders inside the last, incomplete window that part it into powers of two."""
    at, borders = total // window * window, []
    for bit in reversed(range(window.bit_length())):
        if (total % window) >> bit & 1:
            at += 1 << bit
            borders.append(at)
    return borders[:-1]


def _pack_rest(rest: DataFrame, window: int, first_sequence: int) -> DataFrame:
    """Lay the pieces end to end and cut them at the window borders."""
    total = rest.agg(F.sum("length")).first()[0] or 0
    last, borders = total // window, _split_last(total, window)
    inner = F.array(*[F.lit(b).cast("long") for b in borders]) if borders else F.expr("cast(array() as array<bigint>)")

    def number(at: Column) -> Column:
        return F.floor(at / window) + F.size(F.filter(inner, lambda b: b <= at))

    def begin(k: Column) -> Column:
        return F.when(k <= last, k * window).otherwise(F.get(inner, (k - last - 1).cast("int")))

    placed = running_totals(rest, ["row", "start"], ["length"])
    end = F.col("length_before") + F.col("length")
    cut = placed.withColumn("k", F.explode(F.sequence(number(F.col("length_before")), number(end - 1))))
    from_ = F.greatest("length_before", begin(F.col("k")))
    to = F.least(end, F.coalesce(begin(F.col("k") + 1), end))
    return cut.select("row", (F.col("start") + from_ - F.col("length_before")).alias("start"),
                      (to - from_).alias("length"), (F.col("k") + first_sequence).alias("sequence_id"),
                      (from_ - begin(F.col("k"))).alias("offset"))


def pack_lengths(lengths: DataFrame, window: int = 4096) -> DataFrame:
    """Place rows of ``n`` tokens (columns row, n > 0; row unique) in windows.

    ``window`` is a power of two of at least :data:`CLASSES`.  Returns row,
    start, length, sequence_id, offset for each piece.
    """
    spark, unit = lengths.sparkSession, window // CLASSES
    classed = lengths.select("row", F.col("n").cast("long").alias("n"), F.floor(F.col("n") / window).alias("full"),
                             (F.col("n") % window).alias("left"))
    classed = classed.withColumn("class", F.floor(F.col("left") / unit)).withColumn("one", F.lit(1).cast("long"))
    ranked = checkpointed(running_totals(classed, ["row"], ["one", "full"], ["class"]))
    histogram, full_before, sequences = np.zeros(CLASSES, np.int64), {}, 0
    counted = ranked.groupBy("class").agg(F.sum(F.when(F.col("left") > 0, 1).otherwise(0)), F.sum("full")).collect()
    for length_class, n, full in sorted(counted):
        histogram[length_class] = n
        full_before[length_class] = sequences
        sequences += full
    slots, used = [], np.zeros(CLASSES, np.int64)
    for choice, n in packing_plan(histogram):
        for place, length_class in enumerate(choice):
            slots.append((length_class, int(used[length_class]), int(used[length_class]) + n, sequences, place))
            used[length_class] += n
        sequences += n
    full_table = F.broadcast(spark.createDataFrame(list(full_before.items()) or [(0, 0)], "class long, before long"))
    full = (ranked.filter("full > 0").join(full_table, "class")
            .select("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1)).alias("k"),
                    (F.col("before") + F.col("full_before")).alias("first"))
            .select("row", (F.col("k") * window).alias("start"), F.lit(window).cast("long").alias("length"),
                    (F.col("first") + F.col("k")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    slot_table = F.broadcast(spark.createDataFrame(
        slots, "slot_class long, from long, to long, sequence long, place int"))
    remainders = ranked.filter("left > 0").join(
        slot_table, (F.col("class") == F.col("slot_class")) & (F.col("one_before") >= F.col("from"))
        & (F.col("one_before") < F.col("to")), "left")
    remainders = checkpointed(remainders.select(
        "row", (F.col("full") * window).alias("start"), "left", "place",
        (F.col("sequence") + F.col("one_before") - F.col("from")).alias("sequence_id")))
    # The longest document comes last, so what sticks out is always less than that document.
    in_order = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    combined = (remainders.filter(F.col("sequence_id").isNotNull())
                .withColumn("offset", F.coalesce(F.sum("left").over(in_order), F.lit(0)))
                .withColumn("length", F.least(F.col("left"), window - F.col("offset"))))
    rest = remainders.filter(F.col("sequence_id").isNull()).select("row", "start", F.col("left").alias("length"))
    ends = combined.filter("left > length").select("row", (F.col("start") + F.col("length")).alias("start"),
                                                   (F.col("left") - F.col("length")).alias("length"))
    pieces = ["row", "start", "length", "sequence_id", "offset"]
    return (full.select(pieces).unionByName(combined.select(pieces))
            .unionByName(_pack_rest(checkpointed(rest.unionByName(ends)), window, sequences)))


def pack_documents(docs: DataFrame, tokenizer_file: str | Path, end_id: int, window: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them into windows.

    A NULL or empty text is just its end.  Repeated rows are packed one by one.
    An empty table gives an empty result.

    Returns one row per piece: the id column, start (the document's ids before
    it), length, ids (binary, four bytes each), doc_tokens, sequence_id, offset.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    tokens = materialize(token_ids(rows, tokenizer_file, end_id).withColumn("n", (F.length("ids") / 4).cast("long")), "tokens")
    pieces = pack_lengths(tokens.select("row", "n"), window)
    return (tokens.join(pieces.hint("shuffle_hash"), "row")
            .select(F.col("id").alias(id_col), "start", "length",
                    F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
                    .alias("ids"), F.col("n").alias("doc_tokens"), "sequence_id", "offset"))
