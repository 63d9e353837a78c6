"""Reports on the raw lines of CSV dumps."""
