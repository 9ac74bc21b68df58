"""Cross-source analytics on the merged event history."""
