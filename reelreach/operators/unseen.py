"""Find the top-ranked films in a group that a customer has not seen yet.

Joining every customer with every film in a genre and ranking the result scales with customers times
films. Instead, each group is ranked once. If a customer has seen n of its films, the top k unseen ranks
are within the first n + k, so only those are checked and the cost scales with the rental history alone.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
)

from reelreach.functions.numbers import integer_divide
from reelreach.operators.joins import allow_skew_split
from reelreach.operators.owners import KeyPartitioner
from reelreach.operators.ranking import SortOrder, top_k_per_group, with_position
from reelreach.session import run_concurrently, get_shuffle_partitions
from reelreach.sources.scratch import materialize, materialize_all

# Number of ranks per page. This controls how the work is split and does not affect results.
PAGE_SIZE = 64
# Broadcast the first pages if they hold at most this many films in total, to filter the history without a shuffle.
_SMALL_FRONT = 2**16
# Approximate size of a row with a title or name, in ID-only entries. Used to size partitions.
_ENTRIES_PER_TEXT_ROW = 8


class FilmRanking:
    """Films ranked within groups, such as genres or actors. Tied films share a rank.

    ``films`` has one row per ``group_col`` and ``film_id``, with the columns in ``order``. The first page of
    every group is materialized eagerly. It serves most requests using only the rentals of those films.
    """

    def __init__(
        self,
        films: DataFrame,
        group_col: str,
        order: SortOrder,
        page_size: int = PAGE_SIZE,
    ) -> None:
        self.films = films.filter(col(group_col).isNotNull())
        self.shelf = group_col
        self.order = order
        self.page_size = page_size
        self._key = ["customer_id", group_col]
        self._front = materialize(
            top_k_per_group(self.films, [group_col], order, page_size, "_place"),
            "front",
        )
        self._front_size = self._front.count()

    def shortlist(self, requests: DataFrame, seen: DataFrame, k: int) -> DataFrame:
        """Return unseen candidates per request, including all those in the top ``k`` ranks that have unseen films.

        ``requests`` has one row per ``customer_id`` and group. ``seen`` lists the ``customer_id``, group and
        ``film_id`` to exclude and may contain duplicates; without the group column, it applies to every group.
        A null customer has no history and a null group has no films. The result has both the request
        columns and the film columns.
        """
        seen = seen.filter(col("customer_id").isNotNull())
        seen_top = materialize(self._seen_in_front(requests, seen), "seen-in-front")

        with_seen = requests.join(seen_top, self._key, "left")
        depth = coalesce(array_size("_seen"), lit(0)) + k
        is_seen = coalesce(array_contains("_seen", col("film_id")), lit(False))
        first_page_requests = with_seen.filter(depth <= self.page_size).withColumn(
            "_depth", depth
        )
        candidates = (
            self._with_front(first_page_requests, requests)
            .filter(~is_seen)
            .drop("_place", "_seen", "_depth")
        )
        if k <= self.page_size and seen_top.filter(depth > self.page_size).isEmpty():
            return candidates
        fallback_requests = materialize(
            with_seen.filter(depth > self.page_size).drop("_seen"), "unserved"
        )
        return candidates.unionByName(self._from_any_depth(fallback_requests, seen, k))

    def first_unseen(
        self, requests: DataFrame, seen: DataFrame, k: int, name: str = "position"
    ) -> DataFrame:
        """Return the top ``k`` ranks of the `shortlist` per request, with the 1-based rank in column ``name``."""
        # When the first pages are broadcast, repartitioning the requests avoids shuffling their films for ranking.
        return top_k_per_group(
            self.shortlist(requests.repartition("customer_id"), seen, k),
            self._key,
            self.order,
            k,
            name,
        )

    def _with_front(
        self, first_page_requests: DataFrame, requests: DataFrame
    ) -> DataFrame:
        """Join ``first_page_requests`` to films ranked within their ``_depth``. Large joins use a packed shuffle."""
        if self._front_size <= _SMALL_FRONT:
            return first_page_requests.join(self._front, self.shelf).filter(
                col("_place") <= col("_depth")
            )
        partitioner = KeyPartitioner(
            requests,
            self.shelf,
            _ENTRIES_PER_TEXT_ROW,
            self._front_size * _ENTRIES_PER_TEXT_ROW,
        )
        return partitioner.look_up(
            first_page_requests, self._front, up_to=("_place", "_depth")
        ).dropna(subset="_place")

    def _seen_in_front(self, requests: DataFrame, seen: DataFrame) -> DataFrame:
        """Collect the first-page films already seen into ``_seen``, per customer and group."""
        first_page = self._front.select(self.shelf, "film_id")
        if self.shelf in seen.columns:
            broadcastable = self._front_size <= _SMALL_FRONT
            matched = seen.join(
                broadcast(first_page) if broadcastable else first_page,
                first_page.columns,
                "left_semi",
            )
        else:
            partitioner = KeyPartitioner(
                seen, "customer_id", more_entries=requests.count() * self.page_size
            )
            matched = partitioner.matches(
                requests.select(self._key).join(first_page, self.shelf), seen, "film_id"
            )
        return matched.groupBy(self._key).agg(collect_set("film_id").alias("_seen"))

    def _with_depth(self, requests: DataFrame, seen: DataFrame, k: int) -> DataFrame:
        seen_counts = seen.groupBy(self._key).agg(count("*").alias("_depth"))
        return requests.join(seen_counts, self._key, "left").withColumn(
            "_depth", coalesce("_depth", lit(0)) + k
        )

    def _from_any_depth(
        self, requests: DataFrame, seen: DataFrame, k: int
    ) -> DataFrame:
        """Build the shortlist from fully ranked groups, distributing the pages for long histories across tasks."""
        key, spark = self._key, requests.sparkSession
        films = self.films.join(
            allow_skew_split(requests.select(self.shelf).distinct()),
            self.shelf,
            "left_semi",
        )
        seen = seen.join(
            requests.select(key), [name for name in key if name in seen.columns]
        ).select(*key, "film_id")
        ranked, seen = run_concurrently(
            spark,
            partial(
                with_position,
                films,
                [self.shelf],
                self.order,
                "_place",
                spread_ties_by=["film_id"],
            ),
            partial(materialize, seen.distinct(), "seen-by-unserved"),
        )
        pages = self._with_depth(requests, seen, k).select(
            *requests.columns,
            explode(sequence(lit(0), self._page_of("_depth"))).alias("_page"),
        )
        return (
            pages.repartition(get_shuffle_partitions(spark), *key, "_page")
            .join(
                ranked.withColumn("_page", self._page_of("_place")),
                [self.shelf, "_page"],
            )
            .join(seen, [*key, "film_id"], "left_anti")
            .drop("_page", "_place")
        )

    def _page_of(self, rank_col: str) -> Column:
        return integer_divide(col(rank_col) - 1, lit(self.page_size))


def first_unseen_overall(
    customers: DataFrame, films: DataFrame, seen: DataFrame, order: SortOrder, k: int
) -> DataFrame:
    """Run `FilmRanking.first_unseen` with all films in a single group."""
    customers, films, seen = (
        df.withColumn("_shelf", lit(0)) for df in (customers, films, seen)
    )
    customers, films = materialize_all(customers=customers, films=films)
    return (
        FilmRanking(films, "_shelf", order)
        .first_unseen(customers, seen, k)
        .drop("_shelf")
    )
