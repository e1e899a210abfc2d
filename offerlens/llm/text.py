"""What the corpus operators share: words, and rows narrowed to the columns an operator reads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.session import ensure_checkpoint_dir

#: Words are the runs between these six characters (blank, tab, line feed, vertical tab, form feed, return).
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def without_blanks(text: Column) -> Column:
    """The text with every blank character deleted; NULL counts as empty text."""
    out = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def word_count(text: Column) -> Column:
    """Number of words in the text, 0 for NULL."""
    return F.coalesce(F.size(F.filter(F.split(text, BLANK_RUN), lambda w: w != "")), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body's own lambdas use it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: str | None) -> list[str]:
    """The text's words; the same words as :data:`WORD` finds.

    ``str.split`` without an argument would also split at other white space.
    """
    if not text:
        return []
    for blank in BLANKS[1:]:
        if blank in text:
            text = text.replace(blank, " ")
    return [w for w in text.split(" ") if w]


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute a narrow table once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so that lost executors don't bring
    different row ids or a second pass over the texts.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
