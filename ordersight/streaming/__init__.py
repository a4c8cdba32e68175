"""Incremental jobs: streaming repeat labels and batched feature upserts."""
