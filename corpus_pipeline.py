"""Pipeline from raw documents to packed training sequences, persisting one table per stage.

Each stage takes the session, the previous stage's output, and the input table directory.
No stage truncates long texts, and empty input produces empty output. All stages except the last
return exactly their input columns, regardless of column names or null values.
"""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from stargauge.llm.decontamination import drop_contaminated
from stargauge.llm.frames import read_table, restore_input_columns, nest_input_columns
from stargauge.llm.line_templates import drop_recurring_lines
from stargauge.llm.packing import tokenize_and_split, pack_pieces
from stargauge.llm.repetition import QualityRules, assess_quality
from stargauge.llm.simhash import drop_near_duplicates
from stargauge.sources.folders import write_once
from stargauge.sources.scratch import allocate_output_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null and empty texts) or too repetitive.

    The filter depends only on the text, so duplicate rows and rows with a null id can pass.
    """
    return restore_input_columns(
        assess_quality(nest_input_columns(docs, "text")).filter("kept")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop documents that become too short for the quality rules.

    Each line is retained in the document with the smallest id, and ``n_chars`` is recomputed.
    Texts with no removed lines, including null and empty ones, pass through unchanged.
    Duplicate rows are either all kept or all dropped.
    """
    row_without_text = col("row").withField("text", lit(""))
    deduped_df = drop_recurring_lines(
        nest_input_columns(docs, "doc_id", "text").withColumn("row", row_without_text)
    )
    is_long_enough = col("text").rlike(rf"^(?:\s*+\S++){{{QualityRules().min_words}}}")
    filtered_df = deduped_df.filter((col("n_dropped") == 0) | is_long_enough)
    filtered_df = filtered_df.withColumn("n_chars", length("text").cast("long"))
    return restore_input_columns(
        filtered_df, *(name for name in docs.columns if name in ("text", "n_chars"))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Null and empty texts form one group. Ties on id are broken by text hash, duplicate rows are
    collapsed to one, and a row with a null id is kept only if its group has no alternative.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a text window from any benchmark item.

    Null and empty texts are kept. The filter depends only on the text, not on the id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    A null or empty text yields only the end-of-text token. Duplicate rows and rows with a null id
    are all packed.
    """
    packed_df = pack_pieces(tokenize_and_split(docs))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Reuse ``output_dir`` to resume an interrupted run."""
    output_dir = output_dir or allocate_output_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:

        def write_stage(path: str) -> None:
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path)

        docs = spark.read.parquet(
            write_once(spark, join(output_dir, name), write_stage)
        )
    return docs
