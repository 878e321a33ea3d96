"""Registry for looking up built-in jobs by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from stargauge.plans import (
    bias_model,
    estimates,
    genre_model,
    genres,
    ingest,
    profile,
)

_JOB_MODULES = (
    ingest,
    profile,
    genres,
    bias_model,
    genre_model,
    estimates,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
