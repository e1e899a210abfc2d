"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

One hash per shingle gives the whole signature: the hash range is parted into
bins and each bin keeps its smallest hash (one-permutation hashing).  An empty bin
borrows from the first filled bin in a random order of its own (optimal
densification).  Bands of signature values put similar documents into common
buckets.

Documents with equal sets are one node from the start.  A bucket doesn't pair its
nodes with each other but only with one centre, so the number of candidates grows
with the size of a bucket and not with its square.  Candidates are confirmed on
full sets.  What a star can miss are links between nodes of one bucket that neither
holds the centre nor are connected through it.  Only buckets where such nodes remain
are compared in full, in blocks of bounded size, and each block reports no more links
than it has components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from offerlens.llm.components import connected_components
from offerlens.llm.hashing import mixed, window_hashes, word_hashes
from offerlens.llm.text import checkpointed


#: Nodes and shingles in a block of a bucket, and shingles counted at a time.
BLOCK_NODES, BLOCK_SHINGLES, COLUMNS = 512, 1 << 21, 4096


@dataclass(frozen=True)
class Similarity:
    """Words in a shingle, the least share of common shingles in percent, and the bands of the signature.

    With 26 bands of 5 values a pair at 85 % is missed once in four million,
    one at 80 % once in thirty thousand.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 26
    rows: int = 5


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Ascending hashes of the text's distinct shingles; a text of fewer words has one, without words none.

    A to Z are lower-cased first.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    return np.unique(window_hashes(words, min(size, max(1, len(words)))))


def bin_orders(bins: int) -> np.ndarray:
    """For each bin, a fixed random order of all bins that starts with itself."""
    keys = mixed(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins)
    np.fill_diagonal(keys, 0)
    return keys.argsort(1)


def signature(hashes: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; empty bins borrow.  ``hashes`` is ascending and not empty."""
    bins = len(orders)
    width = np.uint64((1 << 64) // bins + 1)
    first = np.searchsorted(hashes, np.arange(bins, dtype=np.uint64) * width)
    value = hashes[np.minimum(first, len(hashes) - 1)]
    filled = (first < len(hashes)) & (value // width == np.arange(bins, dtype=np.uint64))
    source = np.arange(bins)
    empty = np.flatnonzero(~filled)
    source[empty] = orders[empty, filled[orders[empty]].argmax(1)]
    return value[source]


def _signatures(docs: DataFrame, like: Similarity) -> DataFrame:
    """id, n_shingles, digest of the set, and one bucket number per band."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = bin_orders(like.bands * like.rows)
        band = np.arange(like.bands, dtype=np.uint64)
        for batch in batches:
            sizes, digests, buckets = [], [], []
            for text in batch.column(1):
                hashes = shingle_set(text.as_py(), like.shingle)
                sizes.append(len(hashes))
                if not len(hashes):
                    digests.append(None)
                    buckets.append(None)
                    continue
                digests.append(mixed(hashes).sum().tobytes() + mixed(hashes ^ hashes[0]).sum().tobytes())
                bucket = mixed(band + np.uint64(1))
                for column in signature(hashes, orders).reshape(like.bands, like.rows).T:
                    bucket = mixed(bucket ^ column) + column
                buckets.append(bucket.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "buckets"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n_shingles long, digest binary, buckets array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """id and all shingle hashes, as one binary value."""
    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, size).tobytes() for t in texts])

    return docs.select("id", shingles("text").alias("shingles"))


@F.pandas_udf(LongType())
def _in_common(left: pd.Series, right: pd.Series) -> pd.Series:
    """Members that two sets share."""
    return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), True))
                      for a, b in zip(left, right, strict=True)], dtype="int64")


def _star(buckets: DataFrame) -> DataFrame:
    """Each bucket's centre with every other node of the bucket, each pair once.

    A node has the same priority everywhere, so the buckets of a group mostly agree on its centre.
    """
    centres = buckets.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node").alias("p"), "node")).alias("c"))
    return (buckets.join(centres, "bucket").filter("node <> c.node")
            .select(F.greatest("node", "c.node").alias("a"), F.least("node", "c.node").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    small, large = F.least(F.length("left"), F.length("right")), F.greatest(F.length("left"), F.length("right"))
    both = pairs.join(left, "a").join(right, "b").filter(100 * small >= percent * large)
    both = both.select("a", "b", ((F.length("left") + F.length("right")) / 8).cast("long").alias("sum"),
                       _in_common("left", "right").alias("common"))
    return both.filter(100 * F.col("common") >= percent * (F.col("sum") - F.col("common"))).select("a", "b")


def linked_components(components: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Components that links between ``sets`` join, each with the smallest one it reaches.

    Common members are counted for all sets at once, as a product of 0/1 matrices.
    """
    names, component = np.unique(components, return_inverse=True)
    if len(names) == 1:
        return names[:0], names[:0]
    sizes = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
    order = column.argsort(kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((holders > 1).sum()), COLUMNS):
        some = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        member = np.zeros((len(sets), COLUMNS), np.float32)
        member[row[some], column[some] - first] = 1
        common += member @ member.T
    common = common.astype(np.int64)
    a, b = np.nonzero(100 * common >= percent * (sizes[:, None] + sizes - common))
    a, b = component[a], component[b]
    least, last = np.arange(len(names)), None
    while last is None or (least != last).any():
        last = least.copy()
        np.minimum.at(least, a, last[b])
    joined = np.flatnonzero(least != np.arange(len(names)))
    return names[joined], names[least[joined]]


def _missed_by_stars(buckets: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components that have nodes in a common bucket.

    A bucket of two nodes is settled by its star, and of buckets with the same nodes one is enough.
    Every two blocks of a larger bucket meet in one group.
    """
    known = buckets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    n_blocks = F.ceil(F.greatest(F.col("n") / BLOCK_NODES, F.col("total") / BLOCK_SHINGLES)).cast("int")
    unsettled = (known.groupBy("bucket")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total"),
                      F.bit_xor(F.xxhash64("node")).alias("nodes"),
                      (F.min("component") != F.max("component")).alias("parted"))
                 .filter("parted and n > 2").groupBy("n", "total", "nodes").agg(F.min("bucket").alias("bucket"))
                 .select("bucket", n_blocks.alias("blocks")))
    block, blocks = F.col("block"), F.col("blocks")
    meetings = F.when(blocks == 1, F.array(F.lit(0))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), blocks - 1), lambda other: other != block),
        lambda other: F.least(other, block) * blocks + F.greatest(other, block)))
    placed = (known.join(unsettled, "bucket")
              .withColumn("block", F.pmod(F.xxhash64("node", "bucket"), blocks).cast("int"))
              .select(F.col("node").alias("id"), "component", "bucket", F.explode(meetings).alias("meeting")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        held = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        a, b = linked_components(group["component"].to_numpy(), held, percent)
        return pd.DataFrame({"a": a, "b": b})

    kind = components.schema["component"].dataType.simpleString()
    return placed.join(sets, "id").groupBy("bucket", "meeting").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents that are connected by links of at least ``like.percent`` common shingles.

    A NULL text or one without words has no shingles and no links.  A text of
    fewer words than a shingle has its whole word sequence as its only one.  Rows
    that repeat an id share its group.  A row with a NULL id is only grouped with
    rows of an equal set.  An empty table gives an empty result.

    Returns one row per input row: the id column, n_shingles, component_id
    (the smallest id in the group).
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = checkpointed(_signatures(docs, like))
    nodes = checkpointed(signed.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets")))
    buckets = nodes.filter("node is not null").select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    buckets = checkpointed(buckets.join(shared, "bucket"))
    involved = buckets.select(F.col("node").alias("id")).distinct()
    sets = checkpointed(_sets(docs.join(involved, "id", "left_semi"), like.shingle).dropDuplicates(["id"]))
    components = connected_components(checkpointed(_confirmed(_star(buckets), sets, like.percent)))
    missed = checkpointed(_missed_by_stars(buckets, components, sets, like.percent))
    joined = connected_components(missed).select(F.col("node").alias("part"), F.col("component").alias("whole"))
    grouped = (nodes.join(components, "node", "left").withColumn("part", F.coalesce("component", "node"))
               .join(joined, "part", "left").select("digest", F.coalesce("whole", "part").alias("component")))
    return (signed.join(grouped, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))
