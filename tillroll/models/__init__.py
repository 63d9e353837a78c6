"""Models trained on rental and purchase data, each evaluated on held-out data."""
