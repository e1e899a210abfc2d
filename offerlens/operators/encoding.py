"""Categorical encoders: frequency encoding and sorted integer codes.

Frequency encoding counts every column's values in one pass: the columns are
unpivoted into (column, value-as-text) pairs and grouped once.  The counts are
joined back per column with a NULL-safe key, so a NULL value gets the count of
all NULLs.  A join is used rather than ``count() OVER (PARTITION BY value)``
because a window puts every row of a popular value into one task, while a
join against a small count table is broadcast, and a large one is a shuffle
join whose skewed keys adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.ranking import row_numbers

OFFER_ATTRIBUTES = ["campaign_id", "coupon_id", "customer_id", "campaign_type", "age_range",
                    "marital_status", "rented", "family_size", "no_of_children"]


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, n) for every value of every column, NULL included, in one aggregation.

    Values are carried as text so one aggregation covers columns of any type.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.column", "p.value")
    return pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def add_frequencies(df: DataFrame, cols: list[str], prefix: str = "freq_",
                    never_null: frozenset[str] = frozenset(), counted: DataFrame | None = None) -> DataFrame:
    """Add ``<prefix><col>``: the number of rows of ``df`` sharing the row's value of ``col``.

    With ``counted`` its rows are counted instead; a value that none of them has gets NULL.

    Columns in ``never_null`` join on the plain key, so their joins keep the
    same hash partitioning as other joins on that key; the rest join
    NULL-safely so that all NULLs share one count.
    """
    counts = value_counts(df if counted is None else counted, cols)
    out = df
    for c in cols:
        dtype = df.schema[c].dataType
        table = counts.filter(F.col("column") == c).select(
            F.col("value").cast(dtype).alias(f"_v_{c}"), F.col("n").cast("long").alias(f"{prefix}{c}"))
        if c in never_null:
            cond = F.col(c) == F.col(f"_v_{c}")
        else:
            cond = F.col(c).eqNullSafe(F.col(f"_v_{c}"))
        out = out.join(table, cond, "left").drop(f"_v_{c}")
    return out


def frequency_encode(df: DataFrame, cols: list[str], keep: list[str] | None = None,
                     never_null: frozenset[str] = frozenset()) -> DataFrame:
    """Replace each column in ``cols`` by the number of rows sharing its value (NULL is a value)."""
    freq = add_frequencies(df, cols, "_freq_", never_null)
    return freq.select(*(keep or []), *[F.col(f"_freq_{c}").alias(c) for c in cols])


def _is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.ByteType | T.ShortType | T.IntegerType | T.LongType)


def label_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, num, text, code): every column's distinct non-NULL values numbered 1..K in order.

    All columns are handled in one pass: each value goes to a number slot
    (integral columns, ordered by value) or a text slot (everything else as
    text, ordered by code point), and one distributed row number per column
    gives the codes.
    """
    slots = []
    for c in cols:
        integral = _is_integral(df.schema[c].dataType)
        slots.append(F.struct(
            F.lit(c).alias("column"),
            (F.col(c).cast("long") if integral else F.lit(None).cast("long")).alias("num"),
            (F.lit(None).cast("string") if integral else F.col(c).cast("string")).alias("text")))
    values = (df.select(F.explode(F.array(*slots)).alias("v")).select("v.*")
              .filter(F.col("num").isNotNull() | F.col("text").isNotNull())
              .distinct())
    return row_numbers(values, ["num", "text"], ["column"], name="code")


def label_encode(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Replace each column by its code 1..K in sorted order of distinct values; NULL stays NULL.

    Text sorts by code point (Spark compares UTF-8 bytes), numbers by value.
    """
    codes = label_codes(df, cols)
    out = df
    for c in cols:
        slot = "num" if _is_integral(df.schema[c].dataType) else "text"
        table = codes.filter(F.col("column") == c).select(
            F.col(slot).alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        key = F.col(c).cast("long") if slot == "num" else F.col(c).cast("string")
        out = out.join(table, key == F.col(f"_v_{c}"), "left")
    return out.select(*(keep or []), *[F.col(f"_c_{c}").cast("int").alias(c) for c in cols])
