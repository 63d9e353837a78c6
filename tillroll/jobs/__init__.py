"""Batch jobs that write tables or files. Each is safe to rerun or restart."""
