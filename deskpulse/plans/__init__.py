"""Jobs: each reads stored tables from a folder and returns its result DataFrame."""
