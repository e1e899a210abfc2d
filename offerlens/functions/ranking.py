"""Distributed running totals, row numbers and ROC AUC.

A window ordered over a whole table (or over one of two label values) runs in
a single task.  Here rows are first range-partitioned on the ordering key, so
every range bucket is ordered after the one before it.  Each bucket computes
its local running totals in its own task; the per-bucket totals (one row per
bucket, bounded by the bucket count) are accumulated and added back.  The
bucket assignment is checkpointed to the shared folder once, so the local
totals and the bucket offsets are always computed from the same assignment,
also when a lost executor forces a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import ensure_checkpoint_dir


def _default_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(df: DataFrame, order_cols: list[str], value_cols: list[str],
                   group_cols: list[str] | None = None, num_buckets: int | None = None,
                   suffix: str = "_before") -> DataFrame:
    """Add, per group, the sum of each value column over all rows ordered strictly before.

    ``order_cols`` must order rows within a group without ties for the result
    to be deterministic.  Output columns are named ``<value><suffix>``.
    """
    groups = list(group_cols or [])
    ensure_checkpoint_dir(df.sparkSession)
    n = num_buckets or _default_buckets(df)
    bucketed = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in groups + order_cols])
                .withColumn("_bucket", F.spark_partition_id())
                .checkpoint(eager=True))
    w_local = (Window.partitionBy(*groups, "_bucket").orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = bucketed.select("*", *[F.coalesce(F.sum(v).over(w_local), F.lit(0)).alias(f"_l_{v}")
                                   for v in value_cols])
    sizes = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w_off = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_bucket",
                           *[F.coalesce(F.sum(f"_t_{v}").over(w_off), F.lit(0)).alias(f"_o_{v}")
                             for v in value_cols])
    offsets = offsets.select(*[F.col(c).alias(f"_g_{c}") for c in groups], "_bucket",
                             *[f"_o_{v}" for v in value_cols])
    on = local["_bucket"] == offsets["_bucket"]
    for c in groups:
        on = on & local[c].eqNullSafe(offsets[f"_g_{c}"])
    joined = local.join(offsets, on, "left")
    return joined.select(*df.columns, *[(F.col(f"_l_{v}") + F.coalesce(F.col(f"_o_{v}"), F.lit(0)))
                                        .alias(f"{v}{suffix}") for v in value_cols])


def row_numbers(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
                num_buckets: int | None = None, name: str = "row_number") -> DataFrame:
    """1-based row number per group in ``order_cols`` order, computed without a global window."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_totals(ones, order_cols, ["_one"], group_cols, num_buckets)
    return out.withColumn(name, F.col("_one_before") + 1).drop("_one", "_one_before")


def auc_by_group(scored: DataFrame, label_col: str, score_col: str,
                 group_cols: list[str] | None = None, num_buckets: int | None = None) -> DataFrame:
    """ROC AUC per group with ties counting half; NULL where a group lacks either class.

    Rows are first reduced to one row per (group, distinct score) with its
    positive and negative counts, then negatives ranked below each score are
    accumulated with :func:`running_totals`.
    Output: group columns, n_pos, n_neg, auc.
    """
    groups = list(group_cols or [])
    counts = (scored.filter(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(*groups, F.col(score_col).alias("_score"))
              .agg(F.count_if(F.col(label_col) == 1).cast("long").alias("_pos"),
                   F.count_if(F.col(label_col) == 0).cast("long").alias("_neg")))
    ranked = running_totals(counts, ["_score"], ["_neg"], groups, num_buckets)
    per_score = ranked.select(*groups, "_pos", "_neg",
                              (F.col("_pos") * (F.col("_neg_before") + 0.5 * F.col("_neg"))).alias("_wins"))
    totals = per_score.groupBy(*groups).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum("_wins").alias("_wins"))
    return totals.select(
        *groups, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def with_overall_group(df: DataFrame, group_col: str) -> DataFrame:
    """Rows once under their own group and once more under a NULL group meaning 'all rows'."""
    return df.unionByName(df.withColumn(group_col, F.lit(None).cast(df.schema[group_col].dataType)))
