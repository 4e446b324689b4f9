"""The bronze, silver and gold models of the warehouse."""
