"""Detect benchmark passages in a corpus with a prefix-filtered set join (Chaudhuri et al., 2006).

Each benchmark window is represented as a set of shingles with their offsets. A document span can
only match a window if it contains one of the window's rarest shingles, so only those are joined to
the corpus. Each shingle match gives a candidate start position, which is verified word by word.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    expr,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    translate,
    xxhash64,
)

from stargauge.llm.bloom import apply_bloom_filter
from stargauge.llm.frames import (
    doc_key,
    text_or_empty,
    restore_input_columns,
    workspace,
    nest_input_columns,
)
from stargauge.operators.lookup import lookup
from stargauge.sources.scratch import Scratch, materialize

# Matches ASCII letters and digits and all non-ASCII characters. Java regexes test individually
# listed characters with a single lookup, but ranges with a slow chain of calls.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)
# Upper bound on the per-word storage overhead in a Spark row, in bytes.
_WORD_OVERHEAD = 24


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    It matches where a document has at least ``min_percent`` percent of its ``shingle_words``-word
    shingles at the same offsets; 100 requires an exact match. An index of up to ``broadcast_bytes``
    is broadcast. A larger one uses a shuffle join with the same result, with shingles and texts
    prefiltered by a Bloom filter.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100
    broadcast_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"lengths must be positive and min_percent in 1..100 in {self}"
            )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by matches), ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. Null and empty texts have no words in
    either input. Rows that share an ``item_id`` form one item. Items with a null id count towards
    ``n_hit`` but are omitted from ``item_ids``. Each document row is evaluated on its own text,
    even if its id is null or duplicated.

    Texts are never truncated, and empty input yields empty output. Other columns are preserved,
    unless an output column of the same name replaces them.
    """
    occurrences = find_occurrences(docs, benchmark, config)
    word_positions = explode(expr("sequence(start, start + size(window) - 1)")).alias(
        "word"
    )
    hit_counts = (
        occurrences.select("doc_key", word_positions)
        .groupBy("doc_key")
        .agg(count_distinct("word"))
    )
    item_windows = materialize(
        _build_benchmark_windows(benchmark, config).dropna(subset="item_id").distinct()
    )
    matched_items = lookup(
        occurrences.select("doc_key", "window").distinct(), item_windows, "window"
    )
    matched_items = matched_items.groupBy("doc_key").agg(
        sort_array(collect_set("item_id"))
    )
    summary = materialize(
        hit_counts.join(matched_items, "doc_key").toDF("doc_key", "n_hit", "item_ids")
    )

    n_words = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("n_words")
    )
    output_columns = {
        "n_hit": coalesce("n_hit", lit(0)),
        "item_ids": coalesce("item_ids", array()),
        "contaminated": col("n_hit").isNotNull(),
    }
    flagged = lookup(nest_input_columns(docs, doc_key(), n_words), summary, "doc_key")
    return restore_input_columns(
        flagged.withColumns(output_columns), "n_words", *output_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the rest unchanged."""
    contaminated_keys = materialize(
        find_occurrences(docs, benchmark, config).select("doc_key").distinct()
    )
    return restore_input_columns(
        lookup(
            nest_input_columns(docs, doc_key()),
            contaminated_keys,
            "doc_key",
            "left_anti",
        )
    )


def find_occurrences(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return every window match as ``doc_key``, ``start`` (0-based word index) and ``window``.

    The corpus is scanned twice, to count the benchmark's shingles and to probe for the rare ones.
    """
    corpus = docs.select(doc_key(), _words().alias("words"))
    with workspace(docs.sparkSession) as scratch:
        windows = (
            _build_benchmark_windows(benchmark, config).select("window").distinct()
        )
        windows = scratch.keep(_with_set_sizes(windows, config))
        row_bytes_sql = f"octet_length(concat_ws('', window)) + {_WORD_OVERHEAD} * (size(window) + 3)"
        widths, index_bytes = windows.selectExpr(
            "collect_set(width)",
            f"coalesce(sum(bigint(n_prefix) * ({row_bytes_sql})), 0)",
        ).first()
        use_broadcast = index_bytes <= config.broadcast_bytes

        shingles = _hash_corpus_shingles(corpus, widths or [config.shingle_words])
        prefixes = scratch.keep(_prefixes(windows, shingles, use_broadcast, scratch))
        if use_broadcast:
            candidates = _filter_in_bounds(
                shingles.join(broadcast(prefixes), "shingle")
            )
        else:
            candidates = _find_candidates_with_shuffle(
                docs, shingles.drop("words"), prefixes, scratch
            )
        verified = candidates.filter(_contains_window(config))
        return materialize(verified.select("doc_key", "start", "window").distinct())


def _find_candidates_with_shuffle(
    docs: DataFrame, shingles: DataFrame, prefixes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Shuffle-join on the prefix shingles, then attach the words of the matching documents only."""
    filtered_shingles = scratch.keep(
        apply_bloom_filter(shingles, col("shingle"), prefixes, scratch)
    )
    matches = lookup(
        filtered_shingles, prefixes, "shingle", "inner", may_broadcast=False
    )
    matches = scratch.keep(_filter_in_bounds(matches))
    texts = apply_bloom_filter(
        docs.select(doc_key(), "text"), xxhash64("doc_key"), matches, scratch
    )
    doc_words = texts.dropDuplicates(["doc_key"]).select(
        "doc_key", _words().alias("words")
    )
    return matches.join(doc_words.hint("merge"), "doc_key")


def _words() -> Column:
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    window_size = config.window_words
    return (
        benchmark.select("item_id", _words().alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_size} + 1, 1))) AS first",
        )
        .selectExpr("item_id", f"slice(words, first, {window_size}) AS window")
    )


def _with_set_sizes(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Add each window's shingle width, shingle count, required overlap and prefix length.

    A match can miss at most ``n_shingles - n_needed`` shingles, so it must contain at least one of
    any ``n_prefix`` of them.
    """
    return (
        windows.withColumn("width", least(size("window"), lit(config.shingle_words)))
        .withColumn("n_shingles", expr("size(window) - width + 1"))
        .withColumn(
            "n_needed", expr(f"(n_shingles * {config.min_percent} + 99) DIV 100")
        )
        .withColumn("n_prefix", expr("n_shingles - n_needed + 1"))
    )


def _hash_corpus_shingles(corpus: DataFrame, widths: list[int]) -> DataFrame:
    """Hash the shingle of each width at each word position. Codegen avoids copying ``words``."""
    steps = expr(f"sequence(0, greatest(size(words) * {len(widths)} - 1, 0))")
    position = expr(f"int(step DIV {len(widths)})")
    width = get(lit(sorted(widths)), col("step") % len(widths))
    return corpus.select("*", explode_outer(steps).alias("step")).select(
        "doc_key",
        "words",
        size("words").alias("n_words"),
        position.alias("position"),
        xxhash64(F.slice("words", position + 1, width)).alias("shingle"),
    )


def _prefixes(
    windows: DataFrame,
    corpus_shingles: DataFrame,
    use_broadcast: bool,
    scratch: Scratch,
) -> DataFrame:
    """Select each window's ``n_prefix`` rarest shingles, then drop those absent from the corpus."""
    window_shingles = windows.selectExpr(
        "*", "explode(sequence(0, n_shingles - 1)) AS offset"
    )
    window_shingles = window_shingles.withColumn(
        "shingle", expr("xxhash64(slice(window, offset + 1, width))")
    )
    if use_broadcast:
        shingle_keys = broadcast(window_shingles.select("shingle").distinct())
        corpus_shingles = corpus_shingles.join(shingle_keys, "shingle", "left_semi")
    else:
        corpus_shingles = apply_bloom_filter(
            corpus_shingles, col("shingle"), window_shingles, scratch
        )
    rarity_rank_sql = "row_number() OVER (PARTITION BY window ORDER BY count NULLS FIRST, offset) AS rarity"
    return (
        window_shingles.join(
            corpus_shingles.groupBy("shingle").count(), "shingle", "left"
        )
        .selectExpr("*", rarity_rank_sql)
        .filter("rarity <= n_prefix AND count > 0")
        .select("shingle", "offset", "window", "width", "n_needed")
    )


def _filter_in_bounds(matches: DataFrame) -> DataFrame:
    """Add the window's ``start`` and keep matches whose window lies fully within the document."""
    aligned = matches.withColumn("start", expr("position - offset"))
    return aligned.filter("start >= 0 AND start + size(window) <= n_words")


def _contains_window(config: MatchConfig) -> Column:
    if config.min_percent == 100:
        return expr("slice(words, greatest(start, 0) + 1, size(window)) = window")
    # Unrolled, because a higher-order function would disable whole-stage codegen for the join.
    match_terms = (
        f"int({i} + width <= size(window) AND"
        f" slice(words, greatest(start, 0) + {i + 1}, width) = slice(window, {i + 1}, width))"
        for i in range(config.window_words)
    )
    return expr(f"{' + '.join(match_terms)} >= n_needed")
