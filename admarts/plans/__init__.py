"""Jobs: read the source tables of a folder and return a result DataFrame."""
