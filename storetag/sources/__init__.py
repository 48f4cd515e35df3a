"""Readers and writers: declared table schemas, CSV, JDBC, lake tables and chunked exports."""
