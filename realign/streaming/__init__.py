"""Keeping the catalog and the search documents current from the change export as a stream."""
