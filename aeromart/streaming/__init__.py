"""Structured Streaming queries that keep warehouse tables current and resume from their checkpoints."""
