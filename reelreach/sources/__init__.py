"""Readers for the shop's source tables and storage for derived tables."""
