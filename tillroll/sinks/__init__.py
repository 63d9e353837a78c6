"""Table and file sinks whose writes can be safely retried after an interruption."""
