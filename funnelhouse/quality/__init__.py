"""Data quality: key constraint checks, source freshness, and master data and event audits."""
