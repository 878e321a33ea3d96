"""Boilerplate line removal by template mining with a fixed-depth parse tree (He et al., 2017).

Each line is routed to a leaf by its token count and leading tokens. Tokens containing a digit are
masked as variables up front. The remaining tokens are compared by position with the other lines in
the cluster, and fields whose values are rare there also become variables. The constant tokens form
the template.

Each leaf starts as one cluster. To keep unrelated lines from hiding a template, a line that gets no
template is reassigned to exactly one subcluster based on one of its fields, up to a fixed depth.
Clusters at the same level are disjoint, so the cost is linear in the number of lines. Every step is
an aggregation, so the result does not depend on line order.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from stargauge.llm.frames import (
    doc_key,
    text_or_empty,
    restore_input_columns,
    workspace,
    nest_input_columns,
)
from stargauge.operators.lookup import lookup
from stargauge.sources.scratch import Scratch, materialize

_WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# Broadcast at most this many leaf hashes (a few megabytes). No other table is ever broadcast.
_MAX_BROADCAST_LEAVES = 200_000
_shuffled_lookup = partial(lookup, may_broadcast=False)


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for template extraction and recurrence detection.

    - ``min_docs``: minimum number of distinct ``doc_id`` values for a template to be recurring.
    - ``leading_tokens``: number of tree levels below the token count level.
    - ``constant_share``: minimum fraction of a cluster's lines that must share a field value for
      it to be constant. The value must also occur in at least ``min_docs`` lines.
    - ``splits``: number of subcluster levels below a leaf.
    - ``min_similarity`` and ``min_constants``: minimum fraction and number of tokens that a
      template must retain. A line below either threshold matches only lines with the same tokens
      after masking.
    """

    min_docs: int = 5
    leading_tokens: int = 2
    constant_share: float = 0.2
    min_similarity: float = 0.5
    min_constants: int = 4
    splits: int = 2


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines with recurring templates from ``text``, and add ``n_lines`` and ``n_dropped``.

    With ``keep_first``, the smallest ``doc_id`` for each template keeps its lines, so heavily
    duplicated text is not removed from the corpus entirely. Lines are split on line feeds, and
    blank lines are always kept. A null text stays null and has zero lines. Duplicate rows lose the
    same lines and count as one document. Rows with a null id have lines removed but do not count
    towards ``min_docs``.

    Texts are never truncated, and empty input produces empty output. Other columns pass through
    unless an output column has the same name.
    """
    recurring = find_recurring_lines(docs, tree)
    if keep_first:
        recurring = recurring.filter("NOT doc_key.doc_id <=> first_doc_id")
    lines_to_drop = materialize(
        recurring.groupBy("doc_key").agg(collect_set("line").alias("drops"))
    )
    joined = _shuffled_lookup(
        nest_input_columns(docs, doc_key()), lines_to_drop, "doc_key"
    )
    joined = joined.withColumn("lines", split("row.text", "\n"))
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), drops), i -> lines[i])"
    )
    output_cols = {
        "text": expr(
            f"if(drops IS NULL, row.text, array_join({kept_lines_sql}, '\\n'))"
        ),
        "n_lines": expr("bigint(coalesce(array_size(lines), 0))"),
        "n_dropped": expr("bigint(coalesce(array_size(drops), 0))"),
    }
    return restore_input_columns(joined.withColumns(output_cols), *output_cols)


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return recurring template occurrences as ``doc_key, line, template, n_docs, first_doc_id``.

    ``line`` is zero-based. Only hashes are shuffled, and lines are compared field by field only in
    leaves large enough to contain a recurring template.
    """
    with workspace(docs.sparkSession) as scratch:
        lines = scratch.keep(_parse_lines(docs, tree))
        leaves = lines.groupBy("leaf").count().filter(col("count") >= tree.min_docs)
        leaves = scratch.keep(leaves.select("leaf"))
        if leaves.count() <= _MAX_BROADCAST_LEAVES:
            lines = lines.join(broadcast(leaves), "leaf", "left_semi")
        else:
            lines = _shuffled_lookup(lines, leaves, "leaf", "left_semi")
        lines = scratch.keep(lines.withColumn("variant", xxhash64("leaf", "fields")))

        templates = _assign_templates(_build_line_variants(lines, tree), tree, scratch)
        occurrences = _shuffled_lookup(
            lines.select("doc_key", "line", "variant"), templates, "variant"
        )
        # A line without a template falls back to its variant hash and matches only that variant.
        template = coalesce("template", "variant").alias("template")
        occurrences = scratch.keep(occurrences.select("doc_key", "line", template))
        recurring = scratch.keep(_find_recurring_templates(occurrences, tree))
        return materialize(
            _shuffled_lookup(occurrences, recurring, "template", "inner")
        )


def _parse_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return each non-blank line with its ``leaf`` hash and the hashes of its trailing tokens."""
    lines = docs.select(doc_key(), "text").select(
        "doc_key", posexplode_outer(split(text_or_empty(), "\n")).alias("line", "text")
    )
    has_digit = col("text").rlike("[0-9]")
    n_digit_tokens = regexp_count("text", lit(_TOKEN_WITH_DIGIT))
    can_mask = n_digit_tokens <= (1 - tree.min_similarity) * regexp_count(
        "text", lit(r"\S+")
    )
    lines = lines.filter(col("text").rlike(r"\S")).withColumn(
        "n_masked", when(has_digit & can_mask, n_digit_tokens).otherwise(0)
    )
    masked = when(
        col("n_masked") > 0, regexp_replace("text", _TOKEN_WITH_DIGIT, _WILDCARD)
    )
    tokens = regexp_extract_all(masked.otherwise(col("text")), lit(r"\S+"), 0)
    lines = lines.withColumn("tokens", tokens).withColumn("n_tokens", size("tokens"))

    leading = F.slice("tokens", 1, tree.leading_tokens)
    trailing = F.slice("tokens", tree.leading_tokens + 1, col("n_tokens"))
    return lines.select(
        "doc_key",
        "line",
        "n_tokens",
        "n_masked",
        xxhash64("n_tokens", leading).alias("leaf"),
        transform(trailing, lambda token: F.hash(token)).alias("fields"),
    )


def _build_line_variants(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Deduplicate lines into variants.

    ``cells`` encodes each field's position and value, and ``needed`` is the number of cells that
    must be constant to form a template. Variants with fewer fields than that are dropped.
    """
    variants = lines.groupBy("leaf", "variant", "n_tokens", "fields").agg(
        count("*").alias("n_lines"), F.max("n_masked").alias("n_masked")
    )
    min_tokens = greatest(
        ceil(col("n_tokens") * tree.min_similarity), lit(tree.min_constants)
    )
    min_cells = greatest(min_tokens - tree.leading_tokens + col("n_masked"), lit(1))
    cells = expr(
        "transform(fields, (value, i) -> shiftleft(i + 1L, 32) + value) AS cells"
    )
    return variants.filter(size("fields") >= min_cells).select(
        "variant", "leaf", "n_lines", min_cells.cast("int").alias("needed"), cells
    )


def _assign_templates(
    variants: DataFrame, tree: TemplateTreeConfig, scratch: Scratch
) -> DataFrame:
    """Return ``variant, template`` from the first level where a variant has enough constants."""
    members = scratch.keep(variants).withColumn("cluster", col("leaf"))
    level_templates = []
    for _ in range(1 + tree.splits):
        candidates = scratch.keep(_compared(members, tree, scratch))
        level_templates.append(candidates.select("variant", "template").dropna())
        members = candidates.filter("template IS NULL").drop("template")
        if members.isEmpty():
            break
    return reduce(DataFrame.union, level_templates)


def _compared(
    members: DataFrame, tree: TemplateTreeConfig, scratch: Scratch
) -> DataFrame:
    """Return the members that could have a template, with their ``template`` or next ``cluster``.

    The support of an undetected template is at most that of the line's ``needed``-th most frequent
    value. Variable values usually have higher or lower support than that, so the line is routed by
    the first field with exactly that support, as are the other lines of its template.
    """
    # Cell 0 is a sentinel added to every line, so its support equals the cluster size.
    cells = members.selectExpr(
        "* EXCEPT (cells)", "explode(array_append(cells, 0L)) AS cell"
    )
    support = cells.groupBy("cluster", "cell").agg(F.sum("n_lines").alias("support"))
    support = scratch.keep(support.filter(col("support") >= tree.min_docs))
    ranked = (
        _shuffled_lookup(cells, support, ["cluster", "cell"], "inner")
        .groupBy("variant", "leaf", "n_lines", "needed", "cluster")
        .agg(expr("sort_array(collect_list(struct(support, cell)), false) AS ranked"))
        .filter("size(ranked) > needed")
    )
    is_constant = f"c.support >= ranked[0].support * {min(tree.constant_share, 1)}D"
    ranked = ranked.withColumn(
        "constants", expr(f"filter(ranked, c -> {is_constant}).cell")
    )
    return ranked.selectExpr(
        "* EXCEPT (cluster, ranked, constants)",
        "array_remove(ranked.cell, 0L) AS cells",
        "if(size(constants) > needed, xxhash64(leaf, sort_array(constants)), NULL) AS template",
        "xxhash64(cluster, array_min(filter(ranked, c -> c.support = ranked[needed].support).cell))"
        " AS cluster",
    )


def _find_recurring_templates(
    occurrences: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    template_stats = occurrences.groupBy("template").agg(
        count_distinct("doc_key.doc_id").alias("n_docs"),
        F.min("doc_key.doc_id").alias("first_doc_id"),
    )
    return template_stats.filter(col("n_docs") >= tree.min_docs)
