"""Reading the seven raw tables with declared types.

Parquet is the production format.  CSV exports are read the way the source
files were meant: every field as text first, blank text kept as empty text
(distinct from a missing value), the literal ``NA`` as missing, then each
column converted to its declared type with ``try_cast`` so a malformed number
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.schemas import RAW_TABLES


@dataclass(frozen=True)
class RawTables:
    """The seven inputs of the redemption jobs, with declared column types."""

    campaigns: DataFrame
    items: DataFrame
    coupon_items: DataFrame
    demographics: DataFrame
    transactions: DataFrame
    train: DataFrame
    test: DataFrame


_ATTRS = {
    "campaign_data": "campaigns",
    "item_data": "items",
    "coupon_item_mapping": "coupon_items",
    "customer_demographics": "demographics",
    "customer_transactions": "transactions",
    "train_offers": "train",
    "test_offers": "test",
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to their types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table ``name`` from ``folder`` in the given format."""
    schema = RAW_TABLES[name]
    base = folder.rstrip("/")
    if fmt == "parquet":
        return conform(spark.read.parquet(f"{base}/{name}.parquet"), schema)
    if fmt == "csv":
        return read_csv(spark, f"{base}/{name}.csv", schema)
    raise ValueError(f"unsupported format {fmt!r}")


def _breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field goes on over a line break: the line on which it opens has an odd number of quotes."""
    return not spark.read.text(path).filter(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files into ``schema``.

    Blank text stays ``''``; ``NA`` and blank numbers become NULL; values that
    do not parse as their declared type become NULL.  All other text is kept as it is,
    with its blanks, quotes (doubled in the file), commas and line breaks.

    Files are split over tasks unless a field holds a line break.  Then each file
    is read by one task, so a large export of such text should come in many files.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read
           .option("header", "true")
           .option("enforceSchema", "false")
           .option("escape", '"')
           .option("multiLine", _breaks_lines(spark, path))
           .option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false")
           .schema(as_text)
           .csv(path))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.nullif(F.coalesce(f.name, F.lit("")), F.lit("NA")).alias(f.name))
        else:
            cols.append(F.nullif(F.trim(f.name), F.lit("")).try_cast(f.dataType).alias(f.name))
    return raw.select(cols)


def read_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawTables:
    """Read all seven raw tables from ``folder``."""
    return RawTables(**{attr: read_table(spark, folder, name, fmt) for name, attr in _ATTRS.items()})


def write_csv_tables(tables: RawTables, folder: str) -> None:
    """Write the raw tables as headed CSV files, one folder per table.

    Missing values are written as ``NA`` and empty text as an empty field.  Other text is
    quoted only where it must be, so ``read_tables(..., fmt='csv')`` restores
    every value but the text ``NA``, which comes back as missing.
    """
    for name, attr in _ATTRS.items():
        (getattr(tables, attr).write.mode("errorifexists")
         .option("header", "true").option("nullValue", "NA").option("emptyValue", "").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(f"{folder.rstrip('/')}/{name}.csv"))
