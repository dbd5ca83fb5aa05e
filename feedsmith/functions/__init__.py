"""Column-level functions: naming, slugs, defaults and JSON checks."""
