"""Batch and streaming readers for the raw tables, and ingestion of new order files."""
