"""Loads that modify warehouse tables. Each is safe to rerun after an interruption at any point."""
