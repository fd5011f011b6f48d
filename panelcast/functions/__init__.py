"""Column expressions: numeric coercion, code tables, encoders and date helpers."""
