"""Parquet tables with idempotent writes, and scratch space on shared storage."""
