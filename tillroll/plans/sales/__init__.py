"""Reports on sales API responses and the purchase archive."""
