"""Structured Streaming: incremental staging of arriving batch files and its monitors."""
