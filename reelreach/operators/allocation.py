"""Allocation of a limited number of film copies to customers until no further copy can be assigned.

The result is a maximal matching, computed without enumerating the eligible customer-film pairs. Each
shelf's customers and copies are randomly partitioned into shards of bounded size, and each shard is matched
greedily. Customers and copies with no possible match are then dropped, based on counts alone, and the rest are
repartitioned for the next round. Few remain after one round, and a shelf that fits in one shard needs only one.
"""

from __future__ import annotations

from collections import defaultdict, deque
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from reelreach.operators.joins import allow_skew_split
from reelreach.sources.scratch import materialize, materialize_all, release_materialized

# Target average number of customers, and of copies, per shard.
SHARD_SIZE = 4096

_OFFER_SCHEMA = "customer_id long, film_id long, inventory_id long, shelf string"


def allocate(
    customers: DataFrame,
    copies: DataFrame,
    barred: DataFrame,
    desk_size: int = SHARD_SIZE,
) -> DataFrame:
    """Allocate copies to customers and return ``customer_id, film_id, inventory_id, shelf``.

    ``customers`` has one ``customer_id, shelf, wanted`` row per customer. ``copies`` has a row of
    ``inventory_id, film_id, shelf`` for each shelf that a copy belongs to. ``barred`` holds the distinct
    ``customer_id, film_id`` pairs to exclude, and ``desk_size`` is the target shard size. No customer gets
    a film twice or more than ``wanted`` copies, and they get fewer only if no eligible copy remains on their shelf.
    """
    offers_by_round = [
        customers.sparkSession.createDataFrame([], _OFFER_SCHEMA).limit(0)
    ]
    to_release: list[DataFrame] = []
    for round_index in count():
        customers, copies = materialize_all(waiting=customers, copies=copies)
        films = copies.select("shelf", "film_id").distinct()
        barred = barred.select("customer_id", "film_id").join(
            customers.select("customer_id", "shelf"), "customer_id"
        )
        barred = materialize(
            barred.join(allow_skew_split(films), ["shelf", "film_id"], "left_semi"),
            "barred",
        )
        release_materialized(*to_release)
        to_release = [customers, copies, barred]
        if round_index:
            customers, copies = _filter_eligible(customers, copies, films, barred)
            to_release += [customers, copies]
        if customers.isEmpty():
            break
        offers = materialize(
            _allocate_round(customers, copies, barred, round_index, desk_size), "offers"
        )
        offers_by_round.append(offers)

        demand_deltas = offers.select("customer_id", "shelf", lit(-1).alias("wanted"))
        customers = (
            customers.unionByName(demand_deltas)
            .groupBy("customer_id", "shelf")
            .agg(F.sum("wanted").alias("wanted"))
        )
        customers = customers.filter(col("wanted") > 0)
        copies = copies.join(offers, "inventory_id", "left_anti")
        barred = barred.unionByName(offers.drop("inventory_id"))
    release_materialized(*to_release)
    return reduce(DataFrame.unionByName, offers_by_round)


def _filter_eligible(
    customers: DataFrame, copies: DataFrame, films: DataFrame, barred: DataFrame
) -> list[DataFrame]:
    """Return the customers and copies that still have at least one non-barred match on their shelf."""

    def filter_matchable(df: DataFrame, key: str, candidates: DataFrame) -> DataFrame:
        candidate_counts = candidates.groupBy("shelf").agg(
            F.count("*").alias("options")
        )
        barred_counts = barred.groupBy("shelf", key).agg(F.count("*").alias("bars"))
        with_counts = df.join(allow_skew_split(candidate_counts), "shelf").join(
            allow_skew_split(barred_counts), ["shelf", key], "left"
        )
        return with_counts.filter(~col("bars").eqNullSafe(col("options"))).select(
            *df.columns
        )

    return materialize_all(
        waiting=filter_matchable(customers, "customer_id", films),
        copies=filter_matchable(copies, "film_id", customers),
    )


def _allocate_round(
    customers: DataFrame,
    copies: DataFrame,
    barred: DataFrame,
    seed: int,
    desk_size: int,
) -> DataFrame:
    """Hash every customer and copy to one shard (``desk``) of one shelf, and match each shard greedily."""

    def allocate_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        # A shard has three kinds of rows: a customer with unmet demand, an available copy, or a barred pair.
        demand = {}
        stock = defaultdict(list)
        barred_pairs = set()
        columns = [
            shard[name].to_pylist()
            for name in ("customer_id", "film_id", "inventory_id", "wanted")
        ]
        for customer_id, film_id, inventory_id, wanted in zip(*columns, strict=True):
            if wanted is not None:
                demand[customer_id] = wanted
            elif inventory_id is not None:
                stock[film_id].append(inventory_id)
            else:
                barred_pairs.add((customer_id, film_id))
        # Allocate films round-robin to spread the offers over the catalogue.
        film_queue = deque(
            (film_id, sorted(stock[film_id])) for film_id in sorted(stock)
        )
        offers = []
        for customer_id in sorted(demand):
            for _ in range(len(film_queue)):
                film_id, available_copies = film_queue.popleft()
                if (customer_id, film_id) not in barred_pairs:
                    offers.append(
                        {
                            "customer_id": customer_id,
                            "film_id": film_id,
                            "inventory_id": available_copies.pop(),
                        }
                    )
                    demand[customer_id] -= 1
                if available_copies:
                    film_queue.append((film_id, available_copies))
                if not demand[customer_id]:
                    break
        id_schema = pa.schema(
            [(name, pa.int64()) for name in ("customer_id", "film_id", "inventory_id")]
        )
        return pa.Table.from_pylist(offers, id_schema).append_column(
            "shelf", pa.repeat(key[0], len(offers))
        )

    chosen_shelf = min_by("shelf", xxhash64(lit(seed), "inventory_id", "shelf"))
    copies = copies.groupBy("inventory_id", "film_id").agg(chosen_shelf.alias("shelf"))
    customers_and_copies = customers.unionByName(copies, allowMissingColumns=True)
    shard_counts = customers_and_copies.groupBy("shelf").agg(
        ceil(
            greatest(F.count("customer_id"), F.count("inventory_id")) / desk_size
        ).alias("desks")
    )

    def assign_shards(df: DataFrame, shard_key: Column) -> DataFrame:
        shard_id = pmod(xxhash64(lit(seed), shard_key), "desks")
        return df.join(allow_skew_split(shard_counts), "shelf").select(
            *df.columns, shard_id.alias("desk")
        )

    customers_and_copies = assign_shards(
        customers_and_copies, coalesce("customer_id", "inventory_id")
    )
    barred = assign_shards(barred, col("customer_id"))
    barred_in_shard = barred.join(
        customers_and_copies, ["shelf", "desk", "film_id"], "left_semi"
    )
    shard_rows = customers_and_copies.unionByName(
        barred_in_shard, allowMissingColumns=True
    )
    return shard_rows.groupBy("shelf", "desk").applyInArrow(
        allocate_shard, _OFFER_SCHEMA
    )
