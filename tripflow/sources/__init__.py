"""Inputs: the trip table, CSV export lines and files, and message topics."""
