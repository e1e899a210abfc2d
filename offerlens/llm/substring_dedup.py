"""Removal of long passages that an earlier document already holds.

A window is a fixed number of consecutive words.  Most windows occur once, so a
count-min sketch finds those that may repeat before any window is grouped.

1. A window is counted by its anchor, the run of a few words in it with the
   smallest hash.  Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so there are few to count.  Each task sketches its own documents;
   Spark sums the sketches.  A cell never shows less than a window's true count.
   The sketch grows with the text, so about equally few windows pass it at any size.
2. The second pass looks each window up and groups exactly those whose cells all
   show at least two documents.  None that repeats is lost.
3. Words under a window that also starts in a document with a smaller id go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.hashing import mixed, window_hashes, word_hashes
from offerlens.llm.text import words_of

#: Words in an anchor; rows of the sketch.
ANCHOR, SKETCH_ROWS = 16, 2
#: Bytes of text for each cell of a row.  There is about one anchor in 80 bytes, so a fifth of the cells are filled.
BYTES_PER_CELL = 16
#: Cells in a row up to which every task gets the whole sketch (64 MB of bits).  Larger ones stay distributed.
SHARED_CELLS = 1 << 28
#: Windows gathered before a task compares its documents with each other.
BLOCK = 1 << 21
_BITMAP = 1 << 15  # bits in one of Spark's bitmaps


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (size - reach)], values[size - reach:])


def sketch_size(docs: DataFrame) -> int:
    """Cells in each row of a sketch of these documents, a power of two."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(_BITMAP, 1 << (size // BYTES_PER_CELL).bit_length())


def sketch_cells(words: np.ndarray, window: int, size: int) -> np.ndarray:
    """For every window of the text (given by its words' hashes) its cell in each row of ``size`` cells."""
    anchor = min(ANCHOR, window)
    anchors = sliding_minimum(window_hashes(words, anchor), window - anchor + 1)
    return np.stack([mixed(anchors + np.uint64(row)) % np.uint64(size) + np.uint64(row * size)
                     for row in range(SKETCH_ROWS)]).astype(np.int64)


def _hashes(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "replace"))


def repeated_cells(docs: DataFrame, window: int, size: int) -> DataFrame:
    """The cells that at least two documents fill, one row each."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def merged() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.minimum(counts, 2))], ["cell", "n"])

        for batch in batches:
            for text in batch.column(0):
                words = _hashes(text.as_py())
                if len(words) >= window:
                    waiting.append(np.unique(sketch_cells(words, window, size)))
                    held += len(waiting[-1])
                if held >= BLOCK:
                    yield merged()
                    waiting, held = [], 0
        if waiting:
            yield merged()

    cells = docs.select("text").mapInArrow(sketch, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return cells.filter("n > 1").select("cell")


def _bits(cells: DataFrame, size: int) -> np.ndarray:
    """The cells as bits.  The driver holds one bit per cell of the sketch."""
    maps = (cells.groupBy(F.floor(F.col("cell") / _BITMAP).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("cell") % _BITMAP).alias("bits")))
    bits = np.zeros(SKETCH_ROWS * size // 8, np.uint8)
    for part, some in maps.toLocalIterator():
        bits[part * _BITMAP // 8:][:len(some)] = np.frombuffer(some, np.uint8)
    return bits


def _with_own_cells(docs: DataFrame, window: int, size: int, repeated: DataFrame) -> DataFrame:
    """The documents that fill repeated cells, each with those cells in an array."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_key, text in zip(*batch.columns, strict=True):
                words = _hashes(text.as_py())
                if len(words) >= window:
                    cells = np.unique(sketch_cells(words, window, size))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(cells), doc_id.as_py())), pa.array(np.full(len(cells), text_key.as_py())),
                         pa.array(cells)], ["id", "text_key", "cell"])

    own = (docs.mapInArrow(fill, "id long, text_key long, cell long").join(repeated, "cell", "left_semi")
           .groupBy("id", "text_key").agg(F.collect_set("cell").alias("cells")))
    return docs.join(own, ["id", "text_key"]).select("id", "text_key", "text", "cells")


def candidate_windows(docs: DataFrame, window: int, shared_cells: int) -> DataFrame:
    """Windows that may repeat, as rows key, key2, id, text_key, start.

    Documents of one block are compared at once.  A window that an earlier
    document of the block holds is already known to repeat and has no key.  So
    a passage shared by very many documents gives one row with a key per block.
    """
    cells_in_row = sketch_size(docs)
    repeated = repeated_cells(docs, window, cells_in_row)
    if cells_in_row <= shared_cells:
        shared = docs.sparkSession.sparkContext.broadcast(_bits(repeated, cells_in_row))
    else:
        shared, docs = None, _with_own_cells(docs, window, cells_in_row, repeated)

    def is_repeated(cells: np.ndarray, own: list[pa.Scalar]) -> np.ndarray:
        if shared is None:
            return np.isin(cells, own[0].values.to_numpy())
        return (shared.value[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def settled() -> pa.RecordBatch:
            key, key2, ids, text_keys, starts = map(np.concatenate, zip(*waiting, strict=True))
            order = np.lexsort((ids, key2, key))
            key, key2, ids, text_keys, starts = (x[order] for x in (key, key2, ids, text_keys, starts))
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (key2[1:] != key2[:-1])])
            known = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
            return pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64), mask=known), pa.array(key2.view(np.int64), mask=known), pa.array(ids),
                 pa.array(text_keys), pa.array(starts)], ["key", "key2", "id", "text_key", "start"])

        for batch in batches:
            for doc_id, text_key, text, *own in zip(*batch.columns, strict=True):
                words = _hashes(text.as_py())
                if len(words) < window:
                    continue
                filled = is_repeated(sketch_cells(words, window, cells_in_row), own)
                starts = np.flatnonzero(filled.all(0)).astype(np.int32)
                if len(starts):
                    waiting.append((window_hashes(words, window)[starts],
                                    window_hashes(mixed(words), window)[starts],
                                    np.full(len(starts), doc_id.as_py()), np.full(len(starts), text_key.as_py()),
                                    starts))
                    size += len(starts)
                if size >= BLOCK:
                    yield settled()
                    waiting, size = [], 0
        if waiting:
            yield settled()

    return docs.mapInArrow(find, "key long, key2 long, id long, text_key long, start int")


def without_spans(window: int) -> Callable[[str | None, np.ndarray | None], tuple[int, int, str]]:
    """A function from a text and the starts of windows to its words, the removed ones, and the text that stays."""
    def remove(text: str | None, starts: np.ndarray | None) -> tuple[int, int, str]:
        words = words_of(text)
        if starts is None:
            return len(words), 0, " ".join(words)
        change = np.zeros(len(words) + 1, np.int64)
        starts = np.unique(starts)
        change[starts] += 1
        change[starts + window] -= 1
        stays = np.cumsum(change[:-1]) == 0
        return len(words), int((~stays).sum()), " ".join([words[i] for i in np.flatnonzero(stays)])

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text", shared_cells: int = SHARED_CELLS) -> DataFrame:
    """Remove each word under a window of ``window`` words that a document with a smaller id also holds.

    Windows are judged on the input, not on what is left of it.  Ids are whole
    numbers; a NULL id counts as larger than all others.  Rows that repeat an id
    don't remove each other's words.  A NULL text has no words.  An empty table
    gives an empty result.  A sketch with more than ``shared_cells`` cells in a row
    isn't sent to the tasks; documents are joined with their repeated cells instead.

    Returns one row per input row: the id column, n_words, n_removed, and text
    (the words that stay, joined by one blank).
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"),
                       F.col(id_col).isNull().alias("no_id"))
    inputs = docs.select("id", "text_key", "text")
    windows = candidate_windows(inputs, window, shared_cells)
    first = F.min("id").over(Window.partitionBy("key", "key2"))
    # Windows known to repeat skip the comparison; spread by document, they don't meet under one NULL key.
    known = F.when(F.col("key").isNull(), F.xxhash64("id", "start")).otherwise(F.col("key"))
    windows = (windows.withColumn("known", F.col("key").isNull()).withColumn("key", known)
               .withColumn("first", first).filter(F.col("known") | (F.col("id") > F.col("first"))))
    spans = windows.groupBy("id", "text_key").agg(F.collect_list("start").alias("starts"))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def clean(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        remove = without_spans(window)
        return pd.DataFrame([remove(t, s) for t, s in zip(texts, starts, strict=True)],
                            columns=["n_words", "n_removed", "text"])

    return (docs.join(spans, ["id", "text_key"], "left")
            .select(F.when(~F.col("no_id"), F.col("id")).alias(id_col), clean("text", "starts").alias("r"))
            .select(id_col, "r.n_words", "r.n_removed", "r.text"))
