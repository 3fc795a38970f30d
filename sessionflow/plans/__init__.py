"""Jobs over a data folder: each reads its input tables by name and returns a DataFrame."""
