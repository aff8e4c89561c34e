"""Readers and writers: parquet tables, raw CSV rating exports, raw similarity files, text sinks."""
