"""Rate indexes and analytics over market history and vault snapshots."""
