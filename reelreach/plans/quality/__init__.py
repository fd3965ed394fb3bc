"""Data quality checks for source tables before a campaign is built, and for the campaign before it is sent."""
