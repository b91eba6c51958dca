"""Feeds, landing folders, layer tables and report exports."""
