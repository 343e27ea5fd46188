"""Table sources and sinks: declared schemas, Parquet reads and writes,
CSV export and the stored-page table extractor."""
