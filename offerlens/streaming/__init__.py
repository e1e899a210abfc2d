"""Incremental versions of the purchase-history jobs on Structured Streaming."""
