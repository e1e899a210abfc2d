"""DataFrame operators for offers, baskets, purchase history, profiles, encoders and reports."""
