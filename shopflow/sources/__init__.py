"""Readers and writers: typed CSV event scans, Parquet event tables, result CSVs, labelled logs."""
