"""Ingestion of delivered files and loaded exports into standardized tables."""
