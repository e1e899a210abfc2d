"""Greedy word-piece lengths of texts, without building the pieces.

The vocabulary becomes a trie with failure links.  Each node knows where greedy
longest-match goes on when the next character doesn't fit, and how many pieces
that step completes.  One walk over a word's characters then gives its number of
pieces in linear time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

WORD_START = "▁"


class PieceAutomaton:
    """Counts the pieces greedy longest-match cuts a string into.

    A character that no piece covers costs one piece for each of its UTF-8
    bytes, as in vocabularies with byte fallback.
    """

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            node = 0
            for char in piece:
                child = self.next[node].get(char)
                if child is None:
                    child = self.next[node][char] = len(self.next)
                    self.next.append({})
                    is_piece.append(False)
                node = child
            is_piece[node] = node != 0
        #: Where matching goes on after the pieces that a node's string completes, and their number.
        self.fail = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [(0, char, child) for char, child in self.next[0].items()]
        while level:
            for parent, char, node in level:
                if is_piece[node]:
                    self.popped[node] = 1
                elif parent == 0:
                    self.popped[node] = len(char.encode("utf-8", "surrogatepass"))
                else:
                    # The parent's pieces are complete; the rest and this character go on from its link.
                    self.fail[node], more = self._step(self.fail[parent], char)
                    self.popped[node] = self.popped[parent] + more
            level = [(node, char, child) for _, _, node in level for char, child in self.next[node].items()]

    def _step(self, node: int, char: str) -> tuple[int, int]:
        """The node after reading ``char`` at ``node``, and the pieces completed on the way."""
        count = 0
        while (child := self.next[node].get(char)) is None:
            if node == 0:
                return 0, count + len(char.encode("utf-8", "surrogatepass"))
            count += self.popped[node]
            node = self.fail[node]
        return child, count

    def count(self, text: str) -> int:
        node = total = 0
        for char in text:
            node, more = self._step(node, char)
            total += more
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


class WordLengths(dict):
    """Pieces of each word seen so far; emptied when it holds ``most`` words, so its memory is bounded."""

    def __init__(self, automaton: PieceAutomaton, most: int = 500_000):
        super().__init__()
        self.automaton, self.most = automaton, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        n = self.automaton.count(WORD_START + word)
        if len(word) <= 64:
            self[word] = n
        return n


def load_pieces(model_file: str | Path) -> list[str]:
    """The ordinary pieces of a SentencePiece model, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(model_file))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def token_counts(docs: DataFrame, pieces: Iterable[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of words and word pieces of each whole text.

    Words are separated by white space and start with the mark U+2581, which
    takes part in matching.  NULL and empty texts have none.  Repeated rows are
    counted one by one; an empty table gives an empty result.

    Returns one row per input row: the id column, n_words, n_tokens.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(list(pieces))
    selected = docs.select(id_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths: Mapping[str, int] = WordLengths(PieceAutomaton(vocabulary.value))
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").split()
                n_words.append(len(words))
                n_tokens.append(sum(map(lengths.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                [id_col, "n_words", "n_tokens"])

    kind = selected.schema[id_col].dataType.simpleString()
    return selected.mapInArrow(count, f"`{id_col}` {kind}, n_words long, n_tokens long")
