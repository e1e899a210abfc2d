"""Removal of boilerplate lines by log templates.

A line is parsed like a log message down a tree of fixed depth: first by its number
of tokens, then by its leading tokens, where tokens with a digit count as one
variable field.  The rest of the line is parted into four segments, one of which may
be a variable field of the template as well: a line is an instance of a recurring
template if its other three segments recur together.  Where these hold only a few
constant tokens they would fit unrelated lines too, so such a line must recur as a
whole.

Only lines of prose can be boilerplate.  Figures, answers of one or two words, table rows, markup and
source code recur in unlike documents too, but are part of what these say, so they always stay.

What makes a template boilerplate is that unlike documents share it.  Copies and near
copies of one document count once, so they are left for document deduplication.  They
are found by a sample of their word pairs, the ones with the smallest hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import checkpointed

#: Leading tokens on the path to a leaf, segments of the rest, and the constant tokens that three of them must hold.
DEPTH, SEGMENTS, CONSTANTS = 2, 4, 4
VARIABLE = "<*>"
#: Word pairs in a document's sample, those by which documents meet, and the share in percent that near copies have in common.
SAMPLE, MEETING, ALIKE = 64, 8, 67
#: A line of prose has at least three words of letters and isn't indented.
PROSE = r"^(?! |\t)(?:.*?(?<![^ ])[\"'(\u00ab\u201c]?+\p{L}[\p{L}'\u2019-]*+[\"').,:;!?\u2026\u00bb\u201d]*+(?![^ ])){3}"
#: A line of source code or markup starts with a sign or a statement's keyword, or has or ends on signs that prose lacks.
CODE = (r"^(?:[|<>{}\[\]@$`~+=]|(?:import|from|return|def|class|if|elif|else|for|while|try|except|catch|raise|throw|with|"
        r"package|using|namespace|public|private|protected|static|const|let|var|func|function|fn|end|SELECT|INSERT|UPDATE|"
        r"DELETE|CREATE)(?![\p{L}'-]))|[={}]|\(\)|[;\[(,\\]\s*$|</")
#: A token with a digit, matched from its start only, so that long tokens aren't searched again and again.
VARIABLE_TOKEN = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*"


def _with_template_keys(lines: DataFrame) -> DataFrame:
    """Replace the column body by keys, one key per template that the line may be an instance of.

    Lines without a word go.  Each step is a column of its own, so Spark compiles it and computes it once.
    """
    words, rest = F.col("words"), F.greatest(F.size("words") - DEPTH, F.lit(0))
    parts = range(SEGMENTS)

    def segment(k: int) -> Column:
        first, last = ((rest * part / SEGMENTS).cast("int") for part in (k, k + 1))
        return F.slice(words, first + DEPTH + 1, last - first)

    def constants(k: int) -> Column:
        part = F.col(f"segment{k}")
        return F.when(F.col("varies"), F.size(F.array_except(part, F.array(F.lit(VARIABLE))))).otherwise(F.size(part))

    def without(k: int) -> Column:
        others = [j for j in parts if j != k]
        return F.when(sum(F.col(f"constants{j}") for j in others) >= CONSTANTS,
                      F.xxhash64("path", F.lit(k), *[f"hash{j}" for j in others]))

    whole = F.when(~F.col("varies") | F.col("body").rlike(r"\p{L}"),
                   F.xxhash64("path", F.lit(SEGMENTS), *[f"hash{k}" for k in parts]))
    return (lines.withColumn("body", F.btrim("body", F.lit(" \t\r\x0b\x0c"))).filter("body <> ''")
            .withColumn("varies", F.col("body").rlike("[0-9]"))
            .withColumn("body", F.when(F.col("varies"), F.regexp_replace("body", VARIABLE_TOKEN, VARIABLE))
                        .otherwise(F.col("body")))
            .withColumn("words", F.array_remove(F.split("body", " "), ""))
            .withColumn("path", F.xxhash64(F.size("words"), F.slice("words", 1, DEPTH)))
            .withColumns({f"segment{k}": segment(k) for k in parts})
            .withColumns({f"hash{k}": F.xxhash64(f"segment{k}") for k in parts}
                         | {f"constants{k}": constants(k) for k in parts})
            .withColumn("whole", whole)
            .withColumn("keys", F.array_compact(F.array(*map(without, parts))))
            .withColumn("keys", F.when(F.col("whole").isNull(), F.array().cast("array<bigint>"))
                        .when(F.size("keys") == 0, F.array("whole")).otherwise(F.col("keys")))
            .select(*[c for c in lines.columns if c != "body"], "keys"))


def _samples(docs: DataFrame, text_col: str) -> DataFrame:
    """text_key and sample, the smallest hashes of the text's pairs of neighbouring words, ascending."""
    words = F.split(F.translate(text_col, "\n\t\r", "   "), " ")
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.hash(a, b))
    return (docs.select(F.xxhash64(text_col).alias("text_key"), words.alias("words"))
            .select("text_key", F.slice(F.sort_array(F.array_distinct(pairs)), 1, SAMPLE).alias("sample")))


def _originals(samples: DataFrame) -> DataFrame:
    """text_key and original, which is the same for near copies of one document.

    Texts meet where they share one of their smallest hashes.  Each is compared only
    with the smallest key it meets, so the work grows with the number of texts.
    """
    meetings = samples.select("text_key", F.explode(F.slice("sample", 1, MEETING)).alias("pair"))
    centres = meetings.groupBy("pair").agg(F.min("text_key").alias("original"), F.count(F.lit(1)).alias("n"))
    met = (meetings.join(centres.filter("n > 1").drop("n"), "pair").filter("original <> text_key")
           .select("text_key", "original").distinct())
    both = (met.join(samples, "text_key")
            .join(samples.select(F.col("text_key").alias("original"), F.col("sample").alias("other")), "original"))
    common = F.size(F.array_intersect("sample", "other"))
    either = F.least(F.lit(SAMPLE), F.size("sample") + F.size("other") - common)
    copies = both.filter(100 * common >= ALIKE * either).groupBy("text_key").agg(F.min("original").alias("original"))
    return (samples.select("text_key").join(copies, "text_key", "left")
            .select("text_key", F.coalesce("original", "text_key").alias("original")))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Drop every line of prose whose template at least ``min_documents`` unlike documents share.

    Documents are unlike if less than about two thirds of their word pairs are the
    same.  Empty lines stay.  NULL texts, NULL ids and repeated rows are kept as they
    are but for their dropped lines; a document may become empty.  An empty table
    gives an empty result.

    Returns the columns of ``docs`` with the new text, and n_dropped_lines.
    """
    parsed = checkpointed(_with_template_keys(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
        F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "body"))))
    keyed = parsed.select("id", "text_key", "line", F.explode("keys").alias("key"))
    # Only keys of enough lines can have enough documents, and few do.
    frequent = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_documents).select("key")
    found = checkpointed(keyed.join(frequent, "key"))
    holders = found.select("text_key", "key").distinct()
    samples = checkpointed(_samples(docs, text_col).join(found.select("text_key").distinct(), "text_key", "left_semi")
                           .dropDuplicates(["text_key"]))
    recurring = (holders.join(_originals(samples), "text_key").groupBy("key")
                 .agg(F.count_distinct("original").alias("n")).filter(F.col("n") >= min_documents).select("key"))
    dropped = found.join(recurring, "key").groupBy("id", "text_key").agg(F.collect_set("line").alias("dropped"))
    dropped = dropped.select(F.struct("id", "text_key", "dropped").alias("_lines")).hint("shuffle_hash")
    # The hash of the id makes NULL ids meet as well.
    joined = docs.join(dropped, (F.xxhash64(docs[id_col]) == F.xxhash64(F.col("_lines.id")))
                       & docs[id_col].eqNullSafe(F.col("_lines.id"))
                       & (F.xxhash64(docs[text_col]) == F.col("_lines.text_key")), "left")
    recurs, lines = F.col("_lines.dropped"), F.split(docs[text_col], "\n")
    # Only the few lines that recur are looked at for what they are.
    stay = F.filter(lines, lambda line, i: ~(F.array_contains(recurs, i) & line.rlike(PROSE) & ~line.rlike(CODE)))
    others = [docs[c] for c in docs.columns if c not in (text_col, "n_dropped_lines")]
    cleaned = joined.select(*others, docs[text_col], F.when(recurs.isNotNull(), stay).alias("_stay"))
    kept, text = F.col("_stay"), F.col(text_col)
    return cleaned.select(
        *[F.when(kept.isNull(), text).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col else F.col(c)
          for c in docs.columns if c != "n_dropped_lines"],
        F.when(kept.isNull(), 0).otherwise(F.size(F.split(text, "\n")) - F.size(kept)).alias("n_dropped_lines"))
