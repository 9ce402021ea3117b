"""Starloom: a Spark data warehouse that builds a star schema from CRM and ERP exports."""

__version__ = "0.1.0"
