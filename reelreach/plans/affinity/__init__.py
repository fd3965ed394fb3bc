"""Affinity analysis: films by audience overlap, customers by rental history and actors by shared films."""
