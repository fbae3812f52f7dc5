"""Reading raw shop tables with fixed schemas and writing derived tables."""
