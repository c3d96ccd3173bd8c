"""Catalog, search-document and reconciliation jobs."""
