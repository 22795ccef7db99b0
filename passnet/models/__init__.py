"""Models trained on pass data, and search over the entities they represent."""
