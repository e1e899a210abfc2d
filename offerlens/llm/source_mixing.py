"""Mixing sources to target weights by repeating or thinning whole documents.

Words are counted per source.  Weights and a total give each source a target,
and target over size is its repetition rate.  A document appears floor(rate)
times plus once more with probability equal to the fraction, drawn from a hash
of its id and a seed.  Because a few long documents can throw a small source off
its target, several seeds are tried at once and each source uses the one whose
total lands closest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.text import checkpointed, word_count

#: Seeds tried for each source.
N_SEEDS = 32
WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, max_rate: float) -> list[float]:
    """Split ``share`` times the total size over the sources by weight, none above ``max_rate`` times its size.

    What a source can't take is shared among the others by weight, until no
    source is above its limit.
    """
    left = share * sum(sizes)
    targets = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size > 0]
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * unit >= max_rate * sizes[i]]
        for i in full or open_sources:
            targets[i] = max_rate * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in set(full)] if full else []
    return targets


def _draw(id_col: Column, seed: Column) -> Column:
    """A number from 0 up to but not including 1 that depends on the id and the seed alone."""
    return F.xxhash64(id_col, seed).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def mixing_rates(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                 max_rate: float = 2.0) -> DataFrame:
    """source, source_size, target, rate and seed for each source of ``sized`` (id, source, size).

    Sources in code-point order, NULL last, take the weights in turn.  The
    driver holds one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, max_rate)
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("source_size", T.LongType()),
                           T.StructField("target", T.DoubleType()), T.StructField("rate", T.DoubleType())])
    rates = sized.sparkSession.createDataFrame(
        [(r["source"], size, target, target / size if size else 1.0)
         for r, size, target in zip(totals, sizes, targets, strict=True)], schema)
    rated = sized.join(F.broadcast(rates.withColumnRenamed("source", "rated_source")),
                       F.col("source").eqNullSafe(F.col("rated_source")))
    fraction = F.col("rate") - F.floor("rate")
    sums = [F.sum(F.when(_draw(F.col("id"), F.lit(seed)) < fraction, F.col("size")).otherwise(0)).alias(f"extra{seed}")
            for seed in range(N_SEEDS)]
    tried = rated.groupBy("rated_source", "source_size", "target", "rate").agg(*sums)
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = reduce(F.least, [F.struct(F.abs(F.col(f"extra{seed}") - wanted).alias("off"), F.lit(seed).alias("seed"))
                            for seed in range(N_SEEDS)])
    return tried.select(F.col("rated_source").alias("source"), "source_size", "target", "rate",
                        best["seed"].alias("seed"))


def _copies(id_col: Column, rate: Column, seed: Column) -> Column:
    return (F.floor(rate) + (_draw(id_col, seed) < rate - F.floor(rate)).cast("long")).cast("int")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return checkpointed(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                    word_count(F.col(text_col)).alias("size")))


def mixture_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", **settings) -> DataFrame:
    """What the mixture takes of each document, without its text.

    Returns one row per input row: the id column, size (words), source_size,
    target (of its source) and taken (words, repeats counted).  See
    :func:`mix_sources` for nulls and odd rows.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    rates = F.broadcast(mixing_rates(sized, **settings).withColumnRenamed("source", "rated_source"))
    return (sized.join(rates, F.col("source").eqNullSafe(F.col("rated_source")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * _copies(F.col("id"), F.col("rate"), F.col("seed"))).alias("taken")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **settings) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the mixture takes it.

    The texts are never shuffled.  Reruns give the same rows.  A NULL source is
    a source of its own, the last one.  A NULL text has size 0; a source without
    words keeps its rows once.  Rows that repeat an id share their draw.  An
    empty table gives an empty result.
    """
    rates = mixing_rates(_sized(docs, id_col, text_col, source_col), **settings)
    rates = F.broadcast(rates.select(F.struct("source", "rate", "seed").alias("_mix")))
    joined = docs.join(rates, docs[source_col].cast("string").eqNullSafe(F.col("_mix.source")))
    copies = _copies(docs[id_col], F.col("_mix.rate"), F.col("_mix.seed"))
    return (joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .select(*[docs[c] for c in docs.columns]))
