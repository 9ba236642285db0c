"""Load, archive and analyse GTFS-Realtime transit feeds on Apache Spark."""

__version__ = "0.1.0"
