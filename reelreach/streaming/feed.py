"""The rental feed: a landing directory for incoming batches of Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, floor, lit

from reelreach.functions.dates import epoch_day
from reelreach.sources import files
from reelreach.sources.schemas import SCHEMAS
from reelreach.sources.scratch import make_scratch_folder
from reelreach.sources.shop import Shop
from reelreach.streaming.sinks import LiveTable

RENTALS_PER_PARTITION = 10_000_000


def read_rental_stream(
    shop: Shop, feed_dir: str, files_per_batch: int | None = None
) -> Shop:
    """Return the shop with its rentals streamed from ``feed_dir``; the other tables stay static."""
    reader = shop.spark.readStream.schema(SCHEMAS["rental"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return shop.replace(rental=reader.parquet(feed_dir))


def replay_history(
    shop: Shop, table_factory: Callable[[Shop, str], LiveTable], num_batches: int = 3
) -> DataFrame:
    """Replay the stored rental history through a live table in arrival order and return the final table.

    The history is split into batches covering equal time ranges. The stream processes each batch and
    stops, then resumes from its checkpoint for the next one, as a scheduled run does.
    """
    feed_dir = make_scratch_folder(shop.spark, "feed")
    target = make_scratch_folder(shop.spark, "live")
    table = table_factory(read_rental_stream(shop, feed_dir), target)

    day = epoch_day("last_update")
    min_day, max_day, num_rentals = (
        value or 0
        for value in shop.rental.agg(F.min(day), F.max(day), count("*")).first()
    )
    num_partitions = max(
        shop.spark.sparkContext.defaultParallelism, num_rentals // RENTALS_PER_PARTITION
    )
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Each run processes a single micro-batch, so there is no need to keep the state store loaded afterwards.
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    }
    batch_index_col = coalesce(
        floor((day - min_day) * num_batches / (max_day - min_day + 1)), lit(0)
    )
    for batch_index in range(num_batches):
        files.parquet_writer(shop.rental.filter(batch_index_col == batch_index)).mode(
            "append"
        ).parquet(feed_dir)
        table.catch_up(settings)
    return table.read()
