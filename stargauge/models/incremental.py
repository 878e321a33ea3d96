"""A persisted bias model whose incremental updates exactly match a full refit."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stargauge.functions.ratings import is_complete
from stargauge.models.bias import BiasModel, ItemModel, union_by_kind
from stargauge.operators.lookup import lookup
from stargauge.sources.scratch import Scratch
from stargauge.sources.versioned import VersionedTable

_LEDGER_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, version int"
)
# For an item, mean is its mean rating. For a user, it is the mean residual (rating - item mean).
_MEANS_SCHEMA = "kind string, id bigint, n bigint, mean double"


class StoredBiasModel:
    """Item and user effects persisted in a directory, along with a ledger of the source ratings.

    The ledger is used to deduplicate events and to find the users affected when an item's mean
    changes. Each update is written to the ledger first and to the effects second, under the same
    version number, so an update interrupted between the two writes is completed by the next one.
    """

    def __init__(self, spark: SparkSession, model_dir: str):
        self._spark = spark
        self._ledger = VersionedTable(spark, join(model_dir, "ledger"), _LEDGER_SCHEMA)
        self._means = VersionedTable(
            spark, join(model_dir, "means"), _MEANS_SCHEMA, key=["kind", "id"]
        )

    def initialize(self, history: DataFrame) -> None:
        """Fit a model on ``history`` and persist it, unless the directory already contains one."""
        if not self._ledger.version:
            self._ledger.replace(
                _to_ledger_entries(history.withColumn("event_id", lit(None)), version=1)
            )
        if not self._means.version:
            model = BiasModel.fit(history)
            items = model.item_model.items.toDF("item_id", "n", "mean")
            self._means.replace(
                union_by_kind(items, model.users.toDF("user_id", "n", "mean"))
            )

    def add(self, events: DataFrame) -> None:
        """Update the model with previously unseen events, deduplicated by ``event_id``."""
        self._catch_up()
        seen_ids = self._ledger.read().filter("version > 1").select("event_id")
        entries = _to_ledger_entries(events, self._ledger.version + 1).dropDuplicates(
            ["event_id"]
        )
        self._ledger.upsert(lookup(entries, seen_ids, "event_id", "left_anti"))
        self._catch_up()

    def model(self) -> BiasModel:
        """Load the current model for prediction."""
        means = self._means.read()
        items = (
            means.filter("kind = 'item'")
            .drop("kind")
            .toDF("item_id", "n_i", "item_mean")
        )
        users = means.filter("kind = 'user'").drop("kind").toDF("user_id", "n_u", "b_u")
        return BiasModel(ItemModel(items), users)

    def effects(self) -> DataFrame:
        """Return the current effects as ``kind, id, n, mu, effect`` rows."""
        means = self.model().item_model.with_mu(self._means.read())
        return means.selectExpr(
            "kind", "id", "n", "mu", "mean - if(kind = 'item', mu, 0) AS effect"
        )

    def _catch_up(self) -> None:
        for version in range(self._means.version + 1, self._ledger.version + 1):
            with Scratch(self._spark) as scratch:
                self._means.upsert(self._changes(version, scratch))

    def _changes(self, version: int, scratch: Scratch) -> DataFrame:
        """Return updated means for the items rated in ``version`` and all users who rated them."""
        previous_model = self.model()
        ledger = self._ledger.read().filter(col("version") <= version)
        ledger = ledger.withColumn("is_new", col("version") == version)

        added_count = expr("count_if(is_new) AS added")
        items = (
            ledger.filter("is_new")
            .groupBy("item_id")
            .agg(added_count, F.sum("rating").alias("gain"))
        )
        items = scratch.keep(
            _update_means(previous_model.item_model.items, items, "item_id")
        )

        # A new rating adds its residual; an existing one is adjusted for the change in item mean.
        residual_delta = expr("sum(if(is_new, rating, old_mean) - mean) AS gain")
        ratings_by_user = lookup(ledger, items.drop("n"), "item_id", "inner").groupBy(
            "user_id"
        )
        users = _update_means(
            previous_model.users,
            ratings_by_user.agg(added_count, residual_delta),
            "user_id",
        )
        return union_by_kind(items, users).drop("old_mean")


def _to_ledger_entries(ratings: DataFrame, version: int) -> DataFrame:
    return ratings.filter(is_complete()).selectExpr(
        "bigint(event_id) AS event_id",
        "user_id",
        "item_id",
        "rating",
        f"{version} AS version",
    )


def _update_means(means: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    """Apply count deltas (``added``) and sum deltas (``gain``) to ``(key, n, mean)`` rows."""
    joined = lookup(deltas, means.toDF(key, "old_n", "old_mean"), key)
    return joined.fillna(0, ["old_n", "old_mean"]).selectExpr(
        key,
        "old_n + added AS n",
        "(old_n * old_mean + gain) / (old_n + added) AS mean",
        "old_mean",
    )
