"""Campaign configuration options."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CampaignSettings:
    """Message layout and business rules for a campaign.

    Attributes:
        favourite_genres: Number of genres per customer that get offers. The sentences cover the first two.
        films_per_genre: Number of offers in each of those genres.
        actor_films: Number of offers featuring the favourite actor.
        shop_name: Shop name shown in the first sentence.
        most_rented_first: Offer a genre's most rented films first. By default its least rented films come
            first, which steers demand to the back catalogue.
        count_customers_once: Weight every customer equally in the percentile. By default a customer
            is counted once for each of their favourite genres.
        caseless_genres: Treat genre names that differ only in case or trailing spaces as one genre.
    """

    favourite_genres: int = 2
    films_per_genre: int = 3
    actor_films: int = 3
    shop_name: str = "Rental Co"
    most_rented_first: bool = False
    count_customers_once: bool = False
    caseless_genres: bool = False

    def __post_init__(self) -> None:
        if self.favourite_genres < 2:
            raise ValueError(
                "the message speaks of two genres, so favourite_genres must be at least 2"
            )
        if min(self.films_per_genre, self.actor_films) < 1:
            raise ValueError("films_per_genre and actor_films must be at least 1")


DEFAULTS = CampaignSettings()
