"""Fast estimates from mergeable sketches, which scan the data once and shuffle only the sketches."""
