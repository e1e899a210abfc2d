"""offerlens: coupon-redemption analytics on Spark.

The package turns a grocery chain's raw promotion tables (offers, campaigns,
customers, items, coupon-to-item mappings and purchase lines) into per-offer
features, reports and cross-validated boosted-tree redemption scores.  Every
operator is a plain function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan and can prune, push down and re-plan it at run time.

Layout:
    sources    reading and typing the raw tables, load checks, quarantine
    functions  column-level helpers: date parsing, strict aggregates, ranks
    operators  basket, purchase-history, profile, encoding and report operators
    plans      the feature table, its refresh, and model training and scoring
    streaming  incremental versions of the purchase-history features
    queries    one (spark, folder) -> DataFrame job per named query
"""

__version__ = "0.1.0"
