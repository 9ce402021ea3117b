"""Warehouse datasets, from cleaned feeds to the star schema, and the jobs that write them."""
