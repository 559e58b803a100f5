"""Jobs: each reads its input tables from a folder, runs one plan and returns its result."""
