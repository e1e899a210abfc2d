"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame.  Its result is
written as Parquet in the shared folder and read again as the next stage's docs, so
a lost executor never sets the job back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.line_templates import drop_recurring_lines
from offerlens.llm.near_dedup import near_duplicates
from offerlens.llm.packing import pack_documents
from offerlens.llm.queries import documents, tokenizer_file
from offerlens.llm.source_mixing import mix_sources
from offerlens.llm.toxicity import fit_toxicity, toxicity_scores
from offerlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents the classifier doesn't call toxic; it trains on the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    # The document's own columns travel as one, so that none is taken for the score.
    scored = toxicity_scores(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.filter("score < 0.5").select("document.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur across unlike documents."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    cleaned = drop_recurring_lines(docs.select("doc_id", "text", others))
    return cleaned.select([F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Ids may be missing or repeated, so rows are told apart by a stored key of their own.  A missing id loses to all others.
    """
    keyed = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "corpus", "keyed_rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (near_duplicates(keyed, id_col="_row").join(keyed.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(first.alias("first")).select("first._row"))
    return keyed.join(kept, "_row", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned so that sources meet their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 4,096 tokens, one row per piece."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus", name.replace(" ", "_"))
    return docs
