"""Relational operators: ingest flattening, staging, marts, upsert, checks and table utilities."""
