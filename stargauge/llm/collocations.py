"""Collocation mining: find phrases that occur more often than any two-way split would predict."""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    regexp_count,
    row_number,
    struct,
    xxhash64,
)

from stargauge.llm.frames import text_or_empty
from stargauge.llm.phrase_counts import PhraseCounts, PartitioningConfig
from stargauge.llm.phrase_sieve import WORD
from stargauge.operators.lookup import lookup
from stargauge.session import get_shuffle_partitions
from stargauge.sources.scratch import materialize


@dataclass(frozen=True)
class CandidateCriteria:
    """Criteria for candidate phrases: 2 to ``max_words`` words, at least ``min_count`` occurrences.

    A phrase is dropped if a longer candidate containing it accounts for at least
    ``covered_percent`` percent of its occurrences.
    """

    max_words: int = 5
    min_count: int = 100
    covered_percent: int = 100

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                f"max_words must be at least 2 and min_count at least 1 in {self}"
            )


def mine_collocations(
    docs: DataFrame,
    criteria: CandidateCriteria = CandidateCriteria(),
    partitioning: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Score all candidate phrases per language, returning ``lang, phrase, a, l, r, n, score``.

    Texts are lowercased (A-Z only), split into segments at ``.,;:!?`` and line breaks, and
    tokenized on spaces and tabs. ``n`` is the language's total word count, and ``a`` is the number
    of occurrences of the phrase within segments, including overlapping ones. A split into two parts
    that occur ``l`` and ``r`` times scores exactly ``floor(1000 * a * n / (l * r))``. The
    lowest-scoring split is reported, with ties going to the leftmost.

    A null ``text`` is treated as empty and a null ``lang`` as ``und``. Texts are never truncated,
    and duplicate rows are all counted. No other column is read. Empty input yields empty output.
    """
    texts = docs.select(coalesce("lang", lit("und")), text_or_empty()).toDF(
        "lang", "text"
    )
    counts = PhraseCounts.of(
        texts, criteria.max_words, criteria.min_count, partitioning
    )
    candidates = materialize(
        _drop_subsumed_phrases(materialize(counts.phrases()), criteria.covered_percent)
    )
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, size(phrase) - 2)) AS k"
    ).selectExpr(
        "*",
        "slice(phrase, 1, k + 1) AS head",
        f"{_drop_leading_words_sql('k')} AS rest",
    )
    part_counts = materialize(
        counts.look_up(splits.selectExpr("explode(array(head, rest)) AS phrase"))
    )
    splits = lookup(splits, part_counts.toDF("head", "l"), "head", may_broadcast=False)
    splits = lookup(
        materialize(splits), part_counts.toDF("rest", "r"), "rest", may_broadcast=False
    )

    word_totals = texts.groupBy("lang").agg(
        F.sum(regexp_count("text", lit(WORD))).alias("n")
    )
    splits = lookup(
        splits.withColumn("lang", expr("string(phrase[0])")),
        materialize(word_totals),
        "lang",
    )
    phrase_sql = "array_join(CAST(slice(phrase, 2, size(phrase)) AS array<string>), ' ') AS phrase"
    min_splits = splits.groupBy("lang", expr(phrase_sql), "a", "n").agg(
        F.min(struct(collocation_score().alias("score"), "k", "l", "r")).alias("cut")
    )
    return min_splits.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_k_per_language(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language with their ``rank``.

    Phrases are ordered by descending ``score``, descending ``a``, then byte order. They are ranked
    within hash buckets first, so no single task has to sort all phrases of a language.
    """
    n_partitions = get_shuffle_partitions(collocations.sparkSession)
    ranked = collocations
    for n_buckets in (n_partitions, isqrt(n_partitions), 1):
        bucket = pmod(xxhash64("phrase"), lit(n_buckets))
        window = Window.partitionBy("lang", bucket).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = ranked.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )
    return ranked.select(
        "lang", col("rank").cast("long"), *collocations.drop("lang").columns
    )


def collocation_score() -> Column:
    """Compute ``floor(1000 * a * n / (l * r))`` with 38-digit decimals to avoid 64-bit overflow."""
    return expr(
        "CAST(a AS decimal(38, 0)) * n * 1000 DIV (CAST(l AS decimal(38, 0)) * r)"
    )


def _drop_leading_words_sql(n_words_sql: str) -> str:
    return (
        f"concat(slice(phrase, 1, 1), slice(phrase, {n_words_sql} + 2, size(phrase)))"
    )


def _drop_subsumed_phrases(
    frequent_phrases: DataFrame, covered_percent: int
) -> DataFrame:
    """Drop phrases whose occurrences are sufficiently covered by a longer phrase.

    Only one-word extensions are checked, since no longer extension can be more frequent.
    """
    candidates = frequent_phrases.filter("size(phrase) > 2").toDF("phrase", "a")
    subphrases_sql = (
        f"array(slice(phrase, 1, size(phrase) - 1), {_drop_leading_words_sql('1')})"
    )
    extension_counts = candidates.selectExpr(
        f"explode({subphrases_sql}) AS phrase", "a"
    )
    extension_counts = extension_counts.groupBy("phrase").agg(
        F.max("a").alias("longer")
    )
    joined = candidates.join(extension_counts.hint("merge"), "phrase", "left")
    return joined.filter(
        f"longer IS NULL OR 100 * longer < {covered_percent} * a"
    ).drop("longer")
