"""Structured Streaming: incremental loads and running profiles of landed files."""
