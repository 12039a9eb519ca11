"""Ingestion of API responses into the repository table."""
