"""Readers: landed tables, CSV trees, object listings, message folders, REST fetches."""
