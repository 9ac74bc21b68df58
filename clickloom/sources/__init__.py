"""Data sources: warehouse tables, the source manifest and JSON Lines exports."""
