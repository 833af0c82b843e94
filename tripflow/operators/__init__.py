"""Relational building blocks: filters, aggregates, rankings, the report,
size-checked joins and the rider-type classifier."""
