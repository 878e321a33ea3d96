"""Jobs that run each operator on a full input table and return a compact per-row report."""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from stargauge.llm import warc
from stargauge.llm.collocations import top_k_per_language, mine_collocations
from stargauge.llm.context_mixing import fit_byte_model, score_bytes
from stargauge.llm.decontamination import flag_contamination
from stargauge.llm.frames import read_table, limit_arrow_batch_size, text_or_empty
from stargauge.llm.line_templates import drop_recurring_lines
from stargauge.llm.packing import tokenize_and_split, pack_pieces
from stargauge.llm.pii import detect_pii, fit_span_model
from stargauge.llm.pii_examples import generate_synthetic_examples
from stargauge.llm.pii_patterns import BASE_KINDS
from stargauge.llm.repetition import assess_quality
from stargauge.llm.sharding import ShardTree, assign_shards
from stargauge.llm.simhash import find_near_duplicate_groups
from stargauge.llm.substrings import remove_repeated_passages
from stargauge.llm.token_store import read_documents, write_token_store
from stargauge.llm.word_model import count_words, score_words
from stargauge.sources.scratch import allocate_output_folder, materialize


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC records with deduplicated payloads, then read back and summarize them."""
    archive_dir = join(
        output_dir or allocate_output_folder(spark, "archive_pages"), "archive"
    )
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    record = col("record")
    return warc.read_archive(spark, archive_dir).select(
        warc.extract_page_id(warc.extract_header_field(record, "WARC-Record-ID")).alias(
            "page_id"
        ),
        octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(col("payload")).alias("payload_digest"),
        warc.extract_header_field(record, "WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.extract_header_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return flag_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and split the documents, then pack the pieces into 2048-token training sequences."""
    pieces = tokenize_and_split(_read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as grammar-compressed token ids, then read back and summarize it."""
    store_dir = join(
        output_dir or allocate_output_folder(spark, "store_token_ids"), "tokens"
    )
    write_token_store(_read_documents(spark, data_dir), store_dir, end_id)
    return (
        read_documents(spark, store_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the base pattern matches by kind."""

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(base_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        )

    docs = _read_documents(spark, data_dir)
    return detect_pii(docs, fit_span_model(generate_synthetic_examples(docs))).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filter."""
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines whose templates recur across the corpus."""
    return drop_recurring_lines(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents and summarize the remaining text."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shard_documents(
    spark: SparkSession, data_dir: str, *, n_shards: int = 24
) -> DataFrame:
    """Assign each document to a shard by id, and also report its shard for ``n_shards + 1``."""
    tree = ShardTree.regular(n_shards)
    grown_tree = ShardTree.regular(n_shards + 1)
    text_bytes = text_or_empty().cast("binary")
    summaries = _read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(summaries, tree).withColumn(
        "grown_shard", grown_tree.shard_of("doc_id")
    )


def top_collocations(
    spark: SparkSession, data_dir: str, *, per_lang: int = 2000
) -> DataFrame:
    """Return each language's top collocations, ranked by co-occurrence relative to chance."""
    return top_k_per_language(
        mine_collocations(read_table(spark, data_dir, "documents")), per_lang
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word- and byte-level models on about 6/7 of the documents, then score all documents."""
    is_held_out = expr("crc32(string(doc_id)) % 7 <=> 2")
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    train_docs = docs.filter("NOT held_out")
    scored = score_words(
        score_bytes(docs, fit_byte_model(train_docs)), count_words(train_docs)
    )
    base_cols = "n_tokens", "n_known", "train_tokens", "base_score"
    with limit_arrow_batch_size(spark):
        return materialize(
            scored.select("doc_id", "held_out", *base_cols, "score", "bits_per_byte")
        )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
