"""Helpers shared by the jobs."""

from pyspark.sql import SparkSession

from tramyard.schemas import FEED_TABLES
from tramyard.sources.dataset import Dataset
from tramyard.storage.feed_store import FeedStore


def open_seeded_store(spark: SparkSession, data_dir: str, root: str) -> FeedStore:
    """Open the store at `root`; if new, seed it with the feed tables and loads from `data_dir`."""
    store = FeedStore(spark, root)
    if not store.view().number:
        data = Dataset(spark, data_dir)
        table_names = ["feed_loads", *(table.name for table in FEED_TABLES)]
        store.adopt({name: data.paths(name) for name in table_names})
    return store
