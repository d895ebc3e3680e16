"""Raw source readers and persistence of tables and intermediate results on shared storage."""
