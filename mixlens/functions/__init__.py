"""Column expressions for CSV fields, strict JSON, name normalization and deterministic sampling."""
