"""Storage layer: Parquet tables committed by rename, persisted schemas and scratch space."""
