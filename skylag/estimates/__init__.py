"""Quantiles, distinct counts, frequent routes and samples, computed from compact summaries."""
