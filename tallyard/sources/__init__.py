"""Input and output formats for extracts: CSV directories, landed CSV files and Parquet tables."""
