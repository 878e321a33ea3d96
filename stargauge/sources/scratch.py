"""Scratch storage for intermediate tables in the shared ``spark.checkpoint.dir`` folder.

A materialized table survives executor loss, truncates the lineage, and has a known size, which
lets Spark choose a broadcast join before it shuffles the other side.
"""

import logging
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from posixpath import join
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stargauge.session import is_local
from stargauge.sources.folders import resolve_hadoop_path
from stargauge.sources.tables import write_table

_log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    Falls back to a temporary folder in local mode only.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stargauge-")
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(folder)
    return folder


def allocate_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for a job run without an output folder.

    Output written there is not cleaned up automatically.
    """
    folder = _generate_unique_path(spark, label)
    _log.info("%s writes to %s", label, folder)
    return folder


def _generate_unique_path(spark: SparkSession, label: str) -> str:
    return join(get_shared_folder(spark), f"stargauge-{label}-{uuid4().hex}")


class Scratch:
    """A temporary folder for intermediate tables, deleted on exit if used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._folder = _generate_unique_path(spark, "scratch")
        self._file_system, self._location = resolve_hadoop_path(spark, self._folder)
        self._file_system.mkdirs(self._location)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize ``rows`` and return a DataFrame that scans the written table."""
        return write_table(rows, self.new_path())

    def new_path(self) -> str:
        """Return a unique path inside the scratch folder."""
        return join(self._folder, uuid4().hex)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._location, True)


_application_scratch: dict[str, Scratch] = {}
_scoped_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)
_lock = threading.Lock()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store them until the :func:`scratch_scope` or application ends."""
    return get_current_scratch(rows.sparkSession).keep(rows)


def get_current_scratch(spark: SparkSession) -> Scratch:
    """Return the scratch folder of the active :func:`scratch_scope`, or else the application's."""
    return _scoped_scratch.get() or _get_application_scratch(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized inside the block when it exits.

    Write any durable output before then: models and results backed by scratch tables cannot
    be read afterwards.
    """
    with Scratch(spark) as scratch:
        token = _scoped_scratch.set(scratch)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


def _get_application_scratch(spark: SparkSession) -> Scratch:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_scratch:
            _application_scratch[app_id] = Scratch(spark)
            _application_scratch[app_id].remove_on_exit()
        return _application_scratch[app_id]
