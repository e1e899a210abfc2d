"""Exact deduplication that keeps very frequent texts out of the shuffle.

Every text is reduced to a digest once.  A Misra-Gries sketch finds the digests
that may hold more than a small share of all rows.  For these the row that
stays is found with a map-side partial aggregation, and the few winners are
broadcast, so that copies of a hot text are settled where they are read.  Only
the remaining digests, each with a bounded share of the rows, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.text import checkpointed, without_blanks


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_frequent: int = 1000, tracked: int = 20000) -> DataFrame:
    """Group rows whose texts are equal once blanks are deleted, and name the row of each group that stays.

    The row with the most code points in its original text stays, then the
    one with the smallest id.  A NULL text counts as empty.  Rows that repeat
    an id are still told apart: exactly one row of each group is kept.  A NULL
    id loses to every other id.  An empty table gives an empty result.

    ``max_frequent`` bounds the broadcast winners; ``tracked`` is the number of
    counters in the sketch, so any digest above ``1 / (0.75 * tracked)`` of the
    rows is tracked.  Neither changes the result.

    Returns one row per input row: the id column, keep_id, group_size, kept,
    text_sha256 (of the text without blanks).
    """
    rows = checkpointed(docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
        F.unhex(F.sha2(without_blanks(F.col(text_col)), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row")))
    winners = _frequent_winners(rows, max_frequent, tracked)
    marked = rows.join(F.broadcast(winners), "digest", "left")
    settled = marked.filter(F.col("best").isNotNull())
    group = Window.partitionBy("digest")
    rest = (marked.filter(F.col("best").isNull())
            .withColumn("best", F.max(_preference()).over(group))
            .withColumn("group_size", F.count(F.lit(1)).over(group)))
    return settled.unionByName(rest).select(
        F.col("id").alias(id_col),
        F.bitwise_not("best.smaller_id").alias("keep_id"),
        "group_size",
        (F.bitwise_not("best.earlier_row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _preference() -> Column:
    """Greatest for the row that stays.  The bitwise complement reverses the order of integers without overflow."""
    return F.struct("n_chars", F.bitwise_not("id").alias("smaller_id"),
                    F.bitwise_not("row").alias("earlier_row"))


def _frequent_winners(rows: DataFrame, max_frequent: int, tracked: int) -> DataFrame:
    """digest, best and group_size of the most frequent digests, counted exactly; at most a few rows per candidate."""
    key = F.xxhash64("digest")
    candidates = (rows.select(key.alias("key"))
                  .agg(F.expr(f"approx_top_k(key, {max_frequent}, {tracked})").alias("top"))
                  .select(F.explode("top").alias("top"))
                  .filter(F.col("top.count") > 1)
                  .select(F.col("top.item").alias("key")))
    return (rows.withColumn("key", key)
            .join(F.broadcast(candidates), "key", "left_semi")
            .groupBy("digest")
            .agg(F.max(_preference()).alias("best"), F.count(F.lit(1)).alias("group_size")))
