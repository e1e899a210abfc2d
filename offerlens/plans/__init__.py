"""Multi-stage plans: the offer feature table, its refresh, and model training and scoring."""
