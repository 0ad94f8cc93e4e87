"""Refresh the tracking catalog while a stream is running."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

Prepared = TypeVar("Prepared")


@dataclass(frozen=True)
class RefreshingCatalog:
    """A catalog that is reloaded before a micro-batch once the cached copy is ``max_age`` seconds old."""

    load: Callable[[], DataFrame]
    max_age: float = 10.0


Catalog = DataFrame | RefreshingCatalog


def follow(
    catalog: Catalog, prepare: Callable[[DataFrame], Prepared]
) -> Callable[[], Prepared]:
    """Eagerly apply ``prepare`` to the catalog and return a getter that refreshes the cached result when stale.

    If a reload fails, for example while the file is being edited, the getter returns the last good result.
    """
    if isinstance(catalog, DataFrame):
        static_value = prepare(catalog)
        return lambda: static_value
    cached_value, loaded_at = prepare(catalog.load()), time.monotonic()

    def get_or_refresh() -> Prepared:
        nonlocal cached_value, loaded_at
        if time.monotonic() - loaded_at >= catalog.max_age:
            try:
                cached_value = prepare(catalog.load())
            except (ValueError, PySparkException) as error:
                log.warning("Keeping the previous catalog: %s", error)
            loaded_at = time.monotonic()
        return cached_value

    return get_or_refresh
