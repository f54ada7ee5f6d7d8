"""Table sources and sinks: Parquet tables, raw exports, corpora, predictions."""
