"""Writers for the jobs' text and Parquet output formats."""
