"""Column expressions for dirty text, ids, JSON and TIMESTAMP_NTZ values. All run in the JVM."""
