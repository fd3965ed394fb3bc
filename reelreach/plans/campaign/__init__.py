"""Campaign pipeline: builds one row per customer with favourites, recommendations and message text from rentals."""
