"""Jobs over claims that keep arriving."""
