"""Token ids of whole texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import words_of


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Little-endian 32-bit ids of each word seen so far.

    For tokenizers that lower-case, drop white space, keep runs of letters
    together and work on bytes.  Such a tokenizer treats each word by itself,
    so the ids of a text are those of its words in a row.  Plain words go
    straight to the vocabulary; any other word takes the tokenizer's full path.
    Emptied when it holds ``most`` words, so its memory is bounded.
    """

    def __init__(self, tokenizer_json: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,")
        if core != word and core.isalpha():
            # A run of the two marks is one token sequence of its own.
            ids = self[core] + self[word[len(core):]]
        else:
            ids = np.array(self._ids(word), "<u4").tobytes()
        if len(self) >= self.most:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def _ids(self, word: str) -> list[int]:
        lower = word.lower()
        if lower.isascii() and lower.isalpha():
            return [t.id for t in self.model.tokenize(lower)]
        if lower.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word):
            return [t.id for t in self.model.tokenize("".join(map(self.letters.__getitem__, lower.encode())))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


_word_ids: dict[str, WordIds] = {}


def token_ids(docs: DataFrame, tokenizer_file: str | Path, end_id: int, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` that aren't the text, and ``ids``: the text's ids and then ``end_id``.

    ``ids`` is binary, four bytes for each id, little-endian.  A NULL text is
    tokenized as an empty one.
    """
    others = [c for c in docs.columns if c != text_col]
    selected = docs.select(*others, F.col(text_col))
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept between the tasks of a worker process.
        if definition.value not in _word_ids:
            _word_ids.clear()
            _word_ids[definition.value] = WordIds(definition.value)
        ids = _word_ids[definition.value]
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = [b"".join([*map(ids.__getitem__, words_of(t.as_py())), end]) for t in part.column(len(others))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.binary())], [*others, "ids"])

    fields = ", ".join(f"`{c}` {selected.schema[c].dataType.simpleString()}" for c in others)
    return selected.mapInArrow(tokenize, f"{fields}, ids binary")
