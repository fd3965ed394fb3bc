"""Campaign planning reports on customer preferences, audiences and the catalogue."""
