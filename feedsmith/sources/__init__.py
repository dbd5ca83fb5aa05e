"""Readers: landed tables, JSON feed files, raw feed lines and REST pages."""
