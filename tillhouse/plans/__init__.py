"""Batch jobs that populate each layer of the lake, and the pipelines that orchestrate them."""
