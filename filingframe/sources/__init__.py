"""Readers and writers: landed Parquet tables, quarter folders of tab-separated
text, ZIP releases, the industry range file and CSV output."""
