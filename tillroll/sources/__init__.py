"""Readers for the typed tables, CSV exports, landing zone pages and the sales API."""
