"""Readers: Parquet tables and file streams, the topic reader, and the
offset-paged API data source."""
