"""How the operators combine into tables, scripts and ready-to-run jobs."""
