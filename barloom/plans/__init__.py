"""Pipelines that chain several jobs: store setup, the initial load and the nightly run."""
