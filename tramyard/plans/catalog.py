"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tramyard.plans import (
    alerts,
    files,
    learning,
    loading,
    monitors,
    operations,
    quality,
    service,
    trips,
    upkeep,
    vehicles,
)

_MODULES = (
    *(loading, files, upkeep, operations),
    *(quality, trips, service, alerts, vehicles, monitors, learning),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
