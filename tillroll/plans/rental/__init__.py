"""Reports on films, actors, inventory, rentals and payments."""
