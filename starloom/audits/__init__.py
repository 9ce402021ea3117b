"""Audits of source data and warehouse transformations."""
