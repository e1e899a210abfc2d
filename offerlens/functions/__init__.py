"""Column-level helpers: date parsing, strict aggregates, distributed ranks and AUC."""
