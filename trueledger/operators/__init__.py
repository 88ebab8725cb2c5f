"""Generic DataFrame operators; each returns a lazy DataFrame (or Column) and takes column
names and thresholds as arguments."""
