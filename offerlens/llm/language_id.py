"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams by rank.  A document's own
ranking is compared with each profile by the out-of-place distance: the sum of
the rank differences, with the full profile length for n-grams the profile
lacks.  The nearest language wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and the longest n-gram.
PROFILE_LENGTH, LONGEST = 400, 3
UNKNOWN = "und"
_CODE = 21  # bits of a code point
_is_letter: np.ndarray | None = None


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams in ascending order, as integers, and how often each occurs.

    Case is ignored.  Whatever isn't a letter counts as one blank between words;
    n-grams may begin or end with it but don't span words.
    """
    global _is_letter
    if _is_letter is None:
        _is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes *= _is_letter[codes]
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    grams, run = [codes[codes != 0]], codes
    for n in range(2, LONGEST + 1):
        run = (run[:-1] << _CODE) | codes[n - 1:]
        inner = codes[1:len(codes) - 1]
        spans = np.zeros(len(run), bool)
        for k in range(n - 2):
            spans |= inner[k:k + len(run)] == 0
        grams.append(run[~spans])
    return np.unique(np.concatenate(grams), return_counts=True)


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """For each language of ``lang_col``, its most frequent n-grams by rank, counted over all rows.

    Each task sums its own documents first.  The driver gets
    :data:`PROFILE_LENGTH` rows per language.  Rows without language or text are
    ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list] = defaultdict(lambda: [np.zeros(0, np.int64)] * 2)
        waiting: dict[str, list] = defaultdict(list)

        def merge(lang: str) -> None:
            grams, counts = map(np.concatenate, zip(totals[lang], *waiting.pop(lang), strict=True))
            distinct, index = np.unique(grams, return_inverse=True)
            totals[lang] = [distinct, np.bincount(index, counts).astype(np.int64)]

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                waiting[lang.as_py()].append(ngram_counts(text.as_py()))
                if len(waiting[lang.as_py()]) >= 500:
                    merge(lang.as_py())
        for lang in list(waiting):
            merge(lang)
        for lang, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(counts)], ["lang", "gram", "n"])

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counted = (known.mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counted.withColumn("rank", F.row_number().over(by_rank)).filter(F.col("rank") <= PROFILE_LENGTH)
           .select("lang", "rank", "gram").toPandas().sort_values(["lang", "rank"]))
    return {lang: rows["gram"].to_numpy() for lang, rows in top.groupby("lang")}


class ProfileMatcher:
    """Compares texts with all profiles at once."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), [-1]]))
        self.ranks = np.full((len(self.grams), len(profiles)), -1, np.int64)
        for k, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def match(self, text: str | None) -> tuple[str, float]:
        """The nearest language (the first in order among equals) and how near it is, from 0 to 1."""
        grams, counts = ngram_counts(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], -1)
        off = np.where(ranks < 0, PROFILE_LENGTH, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
        best = int(off.argmin())
        return self.languages[best], 1 - float(off[best]) / (PROFILE_LENGTH * len(top))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` that aren't the text, with lang_pred and score, for every whole text.

    A text that is NULL or has no letter gets :data:`UNKNOWN` and score 0.
    Repeated rows get the same answer; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def match(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = ProfileMatcher(shared.value)
        for batch in texts:
            yield pd.DataFrame([matcher.match(t) for t in batch], columns=["lang_pred", "score"])

    others = [c for c in docs.columns if c != text_col]
    return (docs.select(*others, match(F.col(text_col)).alias("_match"))
            .select(*others, "_match.lang_pred", "_match.score"))
