"""A unigram model with add-one smoothing, used as the baseline for other language models.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
"""

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from stargauge.llm.arrays import lengths_to_offsets, sum_runs
from stargauge.llm.frames import (
    doc_key,
    limit_arrow_batch_size,
    restore_input_columns,
    workspace,
    nest_input_columns,
)
from stargauge.llm.texts import to_list_array, split_words
from stargauge.operators.lookup import lookup
from stargauge.sources.scratch import materialize

# End-of-text token. It is whitespace, so it cannot collide with a word.
END = " "
# Each task aggregates and flushes its partial counts once it has buffered more rows than this.
_MAX_PENDING_COUNTS = 500_000
# Logarithms are summed in fixed point with this resolution, so the sum is order-independent.
_LOG_STEP = 2.0**-32


def count_words(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each ``word`` and its ``count``.

    Every input row contributes one end token, even if its text is null.
    """

    def merge_counts(pending: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(pending)
            .group_by("word", False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(["word", "count"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            words = split_words(pc.ascii_lower(batch["text"]))
            pending.append(pa.table({"word": [END], "count": [len(batch)]}))
            pending.append(
                pa.table({"word": words.vocabulary, "count": np.bincount(words.ids)})
            )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
        yield from merge_counts(pending) if pending else []

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, count bigint"
    )
    with workspace(docs.sparkSession), limit_arrow_batch_size(docs.sparkSession):
        return materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )


def score_words(
    docs: DataFrame, counts: DataFrame, max_common_words: int = 200_000
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` and ``base_score``.

    The score sums ``log10((count + 1) / (train_tokens + distinct tokens + 1))`` over the tokens.
    Counts for the ``max_common_words`` most frequent short words are sent to every task. Only the
    remaining words go through a shuffle join, so the vocabulary size is unbounded and frequent
    words cause no skew.

    A null or empty text consists of just the end token. Each row is scored on its own text,
    regardless of its id. Texts are never truncated, and empty input produces empty output. Other
    columns pass through unless an output column has the same name.
    """
    n_train, n_distinct, n_end_tokens = counts.selectExpr(
        "ifnull(sum(count), 0)",
        "count(*)",
        f"ifnull(sum(if(word = '{END}', count, 0)), 0)",
    ).first()
    ranked_words = counts.filter("octet_length(word) <= 64").orderBy(
        desc("count"), "word"
    )
    common_counts = ranked_words.limit(max_common_words).toArrow()
    with workspace(docs.sparkSession) as scratch:
        with limit_arrow_batch_size(docs.sparkSession):
            common_scores = scratch.keep(_score_common_words(docs, common_counts))
        rare_words = common_scores.select("serial", explode("rare_words").alias("word"))
        log_count = expr(f"bigint(rint(log10(count + 1) / {_LOG_STEP}D))")
        rare_scores = (
            lookup(rare_words, counts, "word", "inner", may_broadcast=False)
            .groupBy("serial")
            .agg(count("*").alias("n_rare"), F.sum(log_count).alias("rare_logs"))
        )
        totals = common_scores.drop("rare_words").join(
            rare_scores.hint("merge"), "serial", "left"
        )
        totals = totals.groupBy("doc_key").agg(
            expr("max(n_words + 1) AS n_tokens"),
            expr(
                f"max(n_common + ifnull(n_rare, 0)) + {min(n_end_tokens, 1)} AS n_known"
            ),
            expr("max(common_logs + ifnull(rare_logs, 0)) AS logs"),
        )
        totals = materialize(totals)

    log_numerator = col("logs") * _LOG_STEP + log10(n_end_tokens + 1)
    output_cols = {
        "train_tokens": lit(n_train).cast("long"),
        "base_score": log_numerator - col("n_tokens") * log10(n_train + n_distinct + 1),
    }
    scored = lookup(
        nest_input_columns(docs, doc_key()), totals, "doc_key", may_broadcast=False
    )
    return restore_input_columns(
        scored.withColumns(output_cols), "n_tokens", "n_known", *output_cols
    )


def _score_common_words(docs: DataFrame, common_counts: pa.Table) -> DataFrame:
    """Return each row's partial score from common words and the ``rare_words`` left to look up."""
    log_counts = np.rint(
        np.log10(np.append(common_counts["count"], 0) + 1) / _LOG_STEP
    ).astype(np.int64)
    vocabulary = common_counts["word"].combine_chunks()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(pc.ascii_lower(batch["text"]))
            vocab_indices = (
                pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()
            )
            is_rare = (vocab_indices < 0).take(words.ids)
            rare_offsets = lengths_to_offsets(is_rare)[words.offsets]
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "n_words": np.diff(words.offsets),
                    "n_common": np.diff(words.offsets - rare_offsets),
                    "common_logs": sum_runs(
                        log_counts[vocab_indices].take(words.ids), words.offsets
                    ),
                    "rare_words": to_list_array(
                        words.vocabulary.take(words.ids[is_rare]), rare_offsets
                    ),
                }
            )

    texts = docs.select(doc_key(), "text")
    schema = (
        f"doc_key {texts.dtypes[0][1]}, n_words bigint, n_common bigint, common_logs bigint,"
        " rare_words array<string>"
    )
    return texts.mapInArrow(score_partition, schema).withColumn(
        "serial", monotonically_increasing_id()
    )
