"""Data profiling of the feature table and the archive for exploratory analysis and charts."""
