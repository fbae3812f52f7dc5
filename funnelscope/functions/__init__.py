"""Column-level helpers: exact rounded ratios, money text and time keys."""
