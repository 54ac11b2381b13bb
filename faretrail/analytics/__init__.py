"""Reports and analyses that take sessions or enriched hits and return DataFrames."""
