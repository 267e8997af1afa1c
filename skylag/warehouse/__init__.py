"""Warehouse tables: loading, merging corrections and maintaining incremental summaries."""
