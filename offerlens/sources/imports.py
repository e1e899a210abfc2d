"""Taking in the seven CSV exports: typed tables that every job can read, and a profile of what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.operators.encoding import value_counts
from offerlens.schemas import RAW_TABLES
from offerlens.sources.tables import read_table


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, missing values, empty texts and distinct values of each column, from one aggregation.

    Values are counted first, so that a value on most rows is one row when columns are put together.
    """
    # Adding zero turns a negative zero into the zero it equals.
    comparable = df.select([(F.col(f.name) + 0.0).alias(f.name) if isinstance(f.dataType, T.DoubleType) else f.name
                            for f in df.schema.fields])
    n = F.col("n")
    profile = value_counts(comparable, df.columns).groupBy(F.col("column").alias("column_name")).agg(
        F.sum(n).alias("n_rows"), F.sum(F.when(F.col("value").isNull(), n)).alias("n_missing"),
        F.sum(F.when(F.col("value") == "", n)).alias("n_blank"), F.count("value").alias("n_distinct"))
    # A table without rows has no values to count, but still its columns.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(profile, "column_name", "left").na.fill(0)


def import_csv_tables(spark: SparkSession, csv_folder: str, folder: str) -> DataFrame:
    """Load the CSV exports ``<table>.csv`` of ``csv_folder`` and store them as Parquet tables in ``folder``.

    ``folder`` can then be given to every job.  A table that is already there stops the import.
    Returns table_name, column_name, n_rows, n_missing, n_blank and n_distinct of the stored tables.
    """
    profiles = []
    for name in RAW_TABLES:
        read_table(spark, csv_folder, name, "csv").write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
        profile = column_profile(read_table(spark, folder, name))
        profiles.append(profile.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)
