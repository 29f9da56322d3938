"""I/O for raw text files, Parquet tables and their storage folders."""
