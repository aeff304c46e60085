"""Data sources: captured tables, yearly archive folders, snapshots and text files."""
