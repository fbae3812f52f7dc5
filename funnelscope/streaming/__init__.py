"""Incremental cleaning and counting of event and order feeds."""
