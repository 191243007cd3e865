"""Composed jobs: ingestion, the gated mart build, incremental refreshes, ad-hoc SQL."""
