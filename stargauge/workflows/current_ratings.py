"""A versioned table holding the latest rating for each (user, item) pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from stargauge.functions.ratings import is_complete
from stargauge.sources.tables import RATING_COLUMNS, SCHEMAS
from stargauge.sources.versioned import VersionedTable

_SCHEMA = f"{SCHEMAS['ratings']}, event_id bigint"
_KEY_COLUMNS = ["user_id", "item_id"]
_PRECEDENCE_COLUMNS = ["ts", "event_id", "rating"]


class CurrentRatings:
    """One row per (user, item) with its ``rating``, ``ts`` and source ``event_id``, if any.

    The row with the latest ``ts`` is kept, treating null as oldest. Ties are broken by preferring
    events over historical rows, then the higher ``event_id``, then the higher rating. Precedence
    is independent of arrival order, so events can be batched arbitrarily and merges are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, _SCHEMA, key=_KEY_COLUMNS, precedence=_PRECEDENCE_COLUMNS
        )

    def initialize(self, history: DataFrame) -> None:
        """Create the table from the latest ratings in ``history``, unless it already exists."""
        if not self._table.version:
            self._table.replace(
                _get_latest_ratings(
                    history.withColumn("event_id", lit(None).cast("bigint"))
                )
            )

    def merge(self, events: DataFrame) -> None:
        """Upsert the latest event per key. Conflicts with existing rows are resolved on read."""
        self._table.upsert(_get_latest_ratings(events))

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self._table.read()


def _get_latest_ratings(df: DataFrame) -> DataFrame:
    latest_record = F.max(struct(*_PRECEDENCE_COLUMNS)).alias("newest")
    latest_df = df.filter(is_complete()).groupBy(_KEY_COLUMNS).agg(latest_record)
    return latest_df.select(*_KEY_COLUMNS, "newest.*").select(
        *RATING_COLUMNS, "event_id"
    )
