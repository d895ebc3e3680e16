"""The jobs that write the warehouse: ingestion, audited incremental fact loads, and repairs."""
