"""DataFrame -> DataFrame operators of the shop analysis."""
