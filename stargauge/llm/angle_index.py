"""Index of labelled, quantized vectors and their angles to a few reference directions."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from stargauge.llm.angles import PagedVectorGroup, compute_angles, l2_normalize
from stargauge.operators.matrices import to_vectors
from stargauge.operators.ordering import number_rows
from stargauge.session import get_shuffle_partitions

_INDEX_SCHEMA = (
    "vec_id bigint, label bigint, vector array<int>, norm double, angles array<float>,"
    " nearest bigint, nearest_angle float"
)
# Below this norm, all components fit in int32 and all inner products fit in int64.
_MAX_NORM = 2.0**31
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class IndexConfig:
    """Performance settings for building and searching the index. They do not affect results.

    The ``n_directions`` reference directions are centroids fitted on at most ``sample_rows`` rows.
    Each task searches up to ``group_rows`` rows and can prune them in pages of ``page_rows``.
    """

    n_directions: int = 12
    sample_rows: int = 4096
    group_rows: int = 131_072
    page_rows: int = 4096


@dataclass(frozen=True)
class AngleIndex:
    """Index of ``size`` materialized ``rows``, with ``position`` ordered by nearest direction."""

    rows: DataFrame
    size: int
    layout: IndexConfig

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        scale: int = 256,
        config: IndexConfig = IndexConfig(),
    ) -> "AngleIndex":
        """Index ``vec_id, embedding, label`` rows, quantizing components to ``floor(scale * x)``.

        A row is skipped if its id, label, vector or any component is null, if a component is not
        finite, or if the scaled vector's norm is at least 2**31, where scores could overflow
        int64. Vectors with fewer dimensions, including empty ones, are zero-padded. Duplicate rows
        and duplicate ids are all indexed. Other columns are dropped, and the input may be empty.
        """
        input_df = embeddings.selectExpr(
            "bigint(vec_id)", "bigint(label)", "CAST(embedding AS array<double>)"
        ).dropna()
        n_rows, dim = input_df.selectExpr(
            "count(*)", "greatest(max(size(embedding)), 1)"
        ).first()
        sample_df = input_df.filter(
            pmod(xxhash64("vec_id"), lit(n_rows + 1)) < config.sample_rows
        )
        sample = (
            sample_df.orderBy("vec_id").limit(config.sample_rows).toArrow()["embedding"]
        )
        sample_vectors = _quantize_embeddings(sample.combine_chunks(), dim, scale)[1]
        directions = _fit_centroids(sample_vectors, config.n_directions)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_valid, vectors = _quantize_embeddings(batch["embedding"], dim, scale)
                angles = compute_angles(directions, vectors)
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].filter(is_valid)
                            for name in ("vec_id", "label")
                        },
                        "vector": to_vectors(vectors.astype(np.int32)),
                        "norm": np.linalg.norm(vectors, axis=1),
                        "angles": to_vectors(angles),
                        "nearest": angles.argmin(axis=1),
                        "nearest_angle": angles.min(axis=1),
                    }
                )

        encoded_df = input_df.mapInArrow(encode_batches, _INDEX_SCHEMA)
        index_df, size = number_rows(encoded_df, ["nearest", "nearest_angle", "vec_id"])
        return cls(index_df.drop("nearest", "nearest_angle"), size, config)

    def best_within(self, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` matches in each score window of each query, excluding self-matches.

        ``queries`` holds at most ``group_rows`` indexed rows, with inclusive window bounds in the
        ``lows`` and ``highs`` arrays. ``same_label`` selects whether to search rows with the
        query's label or with any other label. The output has ``seeker`` (the query's position),
        zero-based ``window``, ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.
        """
        spark = self.rows.sparkSession
        page_rows = self.layout.page_rows
        parallelism = min(
            ceil(self.size / page_rows), spark.sparkContext.defaultParallelism
        )
        n_groups = max(1, parallelism, ceil(self.size / self.layout.group_rows))

        def partition_by_group(df: DataFrame, group_expr: str):
            keyed_df = df.selectExpr("struct(*) AS member", f"{group_expr} AS group")
            n_partitions = min(n_groups, get_shuffle_partitions(spark))
            return keyed_df.repartitionById(n_partitions, "group").groupBy("group")

        def search_group(*tables: pa.Table) -> pa.Table:
            index_table, query_table = (
                pa.Table.from_struct_array(table["member"]) for table in tables
            )
            group = PagedVectorGroup(index_table, page_rows)
            matches = np.array(list(group.search(query_table, same_label, k)), np.int64)
            query_positions, windows, row_indices, scores = matches.reshape(-1, 4).T
            return pa.table(
                [query_positions, windows, group.ids[row_indices], scores], output_cols
            )

        def process_cogroup(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
            empty_result = pa.table(
                [np.zeros(0, np.int64)] * len(output_cols), output_cols
            )
            return (
                search_group(index_table, query_table)
                if len(index_table) and len(query_table)
                else empty_result
            )

        output_cols = ["seeker", "window", "vec_id", "score"]
        index_groups = partition_by_group(
            self.rows, f"int(position DIV {max(1, ceil(self.size / n_groups))})"
        )
        query_groups = partition_by_group(
            queries, f"explode(sequence(0, {n_groups - 1}))"
        )
        matches_df = index_groups.cogroup(query_groups).applyInArrow(
            process_cogroup, ", ".join(f"{name} bigint" for name in output_cols)
        )
        rank_window = Window.partitionBy("seeker", "window").orderBy(
            desc("score"), "vec_id"
        )
        return matches_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def _quantize_embeddings(
    embeddings: pa.Array, dim: int, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and an integer-valued matrix of the valid, quantized vectors."""
    vectors = np.zeros((len(embeddings), dim))
    is_present = np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]
    vectors[is_present] = embeddings.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        vectors = np.floor(scale * vectors)
        is_valid = np.linalg.norm(vectors, axis=1) < _MAX_NORM
    return is_valid, vectors[is_valid]


def _fit_centroids(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit unit-length centroids using spherical k-means with farthest-first initialization."""
    fallback_vectors = np.random.default_rng(0).normal(
        size=(n_centroids, vectors.shape[1])
    )
    points = l2_normalize(
        vectors[vectors.any(axis=1)] if vectors.any() else fallback_vectors
    )
    centroids = points[:1]
    while len(centroids) < n_centroids:
        centroids = np.vstack(
            [centroids, points[(points @ centroids.T).max(axis=1).argmin()]]
        )
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = np.where(
            cluster_sums.any(axis=1, keepdims=True),
            l2_normalize(cluster_sums),
            centroids,
        )
    return centroids
