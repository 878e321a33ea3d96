"""Baseline models built from the global mean ``mu``, item effects ``b_i`` and user effects ``b_u``.

The models store ``mu + b_i``, which is simply the item's mean rating. This avoids an extra scan to
compute ``mu`` when fitting user effects or predicting.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit

from stargauge.functions.ratings import is_complete
from stargauge.models import effects
from stargauge.models.cell_blocks import Limits, Shape, with_hot_counts
from stargauge.models.exchange import Exchange
from stargauge.operators.lookup import HotKeyProfile, lookup
from stargauge.sources.scratch import materialize
from stargauge.sources.tables import read_tables, write_tables

# Task memory used by one effect, including its id and index, measured in vector elements.
_VALUES_PER_EFFECT = 8


def shrunk_item_effect(lam: float) -> Column:
    """Compute ``sum(rating - mu) / (n_i + lam)`` from columns ``item_mean``, ``n_i`` and ``mu``."""
    return expr(f"(item_mean - mu) * n_i / (n_i + {float(lam)}D)")


def shrunk_item_mean(lam: float) -> Column:
    """Shrink the item's mean rating toward ``mu`` using ``lam`` pseudo-ratings of that value."""
    return col("mu") + shrunk_item_effect(lam)


def bias_prediction() -> Column:
    """Compute ``mu + b_i + b_u`` from columns ``item_mean`` and ``b_u``."""
    return expr("item_mean + b_u")


def union_by_kind(items: DataFrame, users: DataFrame) -> DataFrame:
    """Union item and user tables with matching non-key columns, keyed by ``kind`` and ``id``."""
    return items.selectExpr(
        "'item' AS kind", "item_id AS id", "* EXCEPT (item_id)"
    ).unionByName(
        users.selectExpr("'user' AS kind", "user_id AS id", "* EXCEPT (user_id)")
    )


@dataclass(frozen=True)
class MeanModel:
    """Predicts the global mean for every row. Serves as the baseline for other models."""

    mu: float | None

    @classmethod
    def fit(cls, train: DataFrame) -> "MeanModel":
        """Compute the global mean in one scan. ``mu`` is None if there are no complete rows."""
        return cls(train.filter(is_complete()).agg(avg("rating")).first()[0])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction = mu``."""
        return df.withColumn("prediction", lit(self.mu).cast("double"))


@dataclass(frozen=True)
class ItemModel:
    """Predicts ``mu + b_i``. ``items`` has ``item_id``, rating count ``n_i`` and ``item_mean``."""

    items: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> "ItemModel":
        """Fit in one aggregation. Shrinkage applies at prediction time, so needs no refit."""
        return cls(materialize(compute_item_means(train)))

    @cached_property
    def _totals(self) -> Row:
        mean_sql = "sum(n_i * item_mean) / sum(n_i) AS mu"
        return self.items.selectExpr("coalesce(sum(n_i), 0) AS n", mean_sql).first()

    @property
    def mu(self) -> float | None:
        """The mean of the training ratings."""
        return self._totals["mu"]

    @property
    def n_ratings(self) -> int:
        """The number of training ratings."""
        return self._totals["n"]

    def with_mu(self, df: DataFrame) -> DataFrame:
        """Add ``mu`` as a column."""
        return df.withColumn("mu", lit(self.mu).cast("double"))

    def effects(self, lam: float) -> DataFrame:
        """Return ``item_id``, rating count ``n``, ``mu`` and effects ``b_i`` and ``b_i_shrunk``."""
        return self.with_mu(self.items).select(
            "item_id",
            col("n_i").alias("n"),
            "mu",
            expr("item_mean - mu AS b_i"),
            shrunk_item_effect(lam).alias("b_i_shrunk"),
        )

    def scores(self, lam: float) -> DataFrame:
        """Return ``item_id``, rating count ``n`` and the shrunk mean rating as ``score``."""
        score = shrunk_item_mean(lam).alias("score")
        return self.with_mu(self.items).select("item_id", col("n_i").alias("n"), score)

    def predict(self, df: DataFrame, lam: float = 0.0) -> DataFrame:
        """Add ``prediction = mu + sum(rating - mu) / (n_i + lam)``."""
        scores = self.scores(lam).drop("n") if lam else self.items.drop("n_i")
        return lookup(df, scores.toDF("item_id", "prediction"), "item_id")


@dataclass(frozen=True)
class BiasModel:
    """Predicts ``mu + b_i + b_u``. ``users`` has ``user_id``, rating count ``n_u`` and ``b_u``."""

    item_model: ItemModel
    users: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> "BiasModel":
        """Fit item effects, then user effects on the residuals, without iteration or shrinkage."""
        item_model = ItemModel.fit(train)
        users = (
            lookup(train.filter(is_complete()), item_model.items.drop("n_i"), "item_id")
            .groupBy("user_id")
            .agg(count("*").alias("n_u"), expr("avg(rating - item_mean) AS b_u"))
        )
        return cls(item_model, materialize(users))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BiasModel":
        """Load a model written by :meth:`save`."""
        items, users = read_tables(spark, folder, "items", "users")
        return cls(ItemModel(items), users)

    def save(self, folder: str) -> None:
        """Write the model to a new directory."""
        write_tables(folder, items=self.item_model.items, users=self.users)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join in ``n_i``, ``item_mean``, ``n_u`` and ``b_u``, which are null for unseen ids."""
        hot_key_profile = HotKeyProfile(df)
        df = lookup(df, self.item_model.items, "item_id", census=hot_key_profile)
        return lookup(df, self.users, "user_id", census=hot_key_profile)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction = mu + b_i + b_u``."""
        prediction = bias_prediction().alias("prediction")
        return self.attach(df).select(*df.columns, prediction)

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Return the complete rows with their ``residual``. Effects of unseen ids default to 0."""
        joined = self.attach(ratings.filter(is_complete()))
        residual = expr(
            "rating - coalesce(item_mean, mu) - coalesce(b_u, 0) AS residual"
        )
        return self.item_model.with_mu(joined).select(*ratings.columns, residual)


def compute_item_means(train: DataFrame) -> DataFrame:
    """Aggregate complete rows by ``item_id`` into count ``n_i`` and mean rating ``item_mean``."""
    per_item = train.filter(is_complete()).groupBy("item_id")
    return per_item.agg(count("*").alias("n_i"), avg("rating").alias("item_mean"))


def fit_alternating_effects(
    train: DataFrame,
    n_iterations: int = 10,
    lam: float = 1.0,
    limits: Limits = Limits(),
) -> DataFrame:
    """Fit shrunken item and user effects against each other, starting from ``b_u = 0``.

    Returns ``kind, id, n, effect``. The ratings are laid out once, and a pass moves only effects.
    """
    if n_iterations < 1:
        raise ValueError(f"passes must be at least 1, not {n_iterations}")
    deviation = col("rating") - lit(MeanModel.fit(train).mu)
    id_cols = (col(key).cast("bigint") for key in ("user_id", "item_id"))
    residuals = train.filter(is_complete()).select(
        *id_cols, deviation.alias("residual")
    )
    shape = Shape.of(residuals, _VALUES_PER_EFFECT, limits)
    residuals = with_hot_counts(residuals.withColumn("fold", lit(0)), shape)
    update_step, output_step = (
        partial(step, lam=lam) for step in (effects.improve, effects.tabulate)
    )

    with Exchange(residuals, shape) as exchange, ExitStack() as storage:
        messages_to_items = exchange.alternate(
            "user", effects.start, update_step, n_iterations - 1, storage
        )
        messages_to_users = exchange.send(
            "item", update_step, messages_to_items, storage
        )
        items, users = (
            exchange.run(
                kind,
                output_step,
                messages,
                f"{kind}_id bigint, n bigint, effect double",
            )
            for kind, messages in (
                ("item", messages_to_items),
                ("user", messages_to_users),
            )
        )
        return union_by_kind(exchange.keep(items), exchange.keep(users))
