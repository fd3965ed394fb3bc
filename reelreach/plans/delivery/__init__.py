"""Campaign delivery and uplift measurement."""
