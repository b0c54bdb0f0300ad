"""Readers for the input tables and for landed delimited files."""
