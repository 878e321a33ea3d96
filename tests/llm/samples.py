"""Small synthetic corpora and DataFrame helpers for the tests."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stargauge.sources.tables import create_small_dataframe

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row doc_key words lines count position key first start window variant spans lot group"
    " fingerprint leader drops found measures _salt a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text whose words contain no digits and are very unlikely to repeat."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuäé", k=6)) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blanks, duplicate texts and IDs, boundary IDs, unusual whitespace and long texts."""
    shared_passage = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, f"{generate_text(2, 30)}\n{shared_passage}\n{generate_text(3, 5)}"),
        (6, f"  {shared_passage.upper()}\r\n\n{shared_passage} \t"),
        (7, generate_text(4, 80)),
        (7, generate_text(4, 80)),
        (7, f"{generate_text(5, 20)} {shared_passage}"),
        (8, generate_text(4, 80)),
        (9, "ha " * 30_000),
        (
            10,
            "\n".join(generate_text(100 + line_index, 40) for line_index in range(600)),
        ),
        (11, "x" * 20_000),
        (12, "naïve café   😀 ΣΑΣ İ <|endoftext|>  it's\n\n\n a\x00b\x1f c\u0085d #$%"),
        (13, "same line\nsame line\n \n \nsame line\r\n**|**"),
        (None, shared_passage),
        (None, generate_text(6, 70)),
        (None, None),
        (-(2**63), generate_text(7, 20)),
        (2**63 - 1, f"{generate_text(7, 20)} end"),
    ]


def make_edge_case_benchmark() -> list[tuple]:
    """Return benchmark items with long, short, null or punctuation-only text, duplicates and a null ID."""
    return [
        (2, generate_text(1, 25)),
        (10, generate_text(1, 25)),
        (10, generate_text(1, 25)),
        (3, "HA, ha; ha!"),
        (4, "one"),
        (5, "Same-Line"),
        (6, None),
        (7, "..."),
        (8, f"{generate_text(4, 9)} other"),
        (None, generate_text(6, 12)),
    ]


def make_edge_case_pages() -> list[tuple]:
    """Return pages with duplicate, empty and null payloads, and WARC headers embedded in a URL and payload."""
    payload_with_warc_headers = (
        "é\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:x-page:1:0>\r\n\r\n"
    )
    return [
        (5, "http://a.example/", "<p>same</p>"),
        (-3, None, "<p>same</p>"),
        (-3, None, "<p>same</p>"),
        (None, "http://b.example/", "<p>same</p>"),
        (None, "http://c.example/", "alone"),
        (
            6,
            "http://d.example/\r\nWARC-Type: revisit\r\n\r\n",
            payload_with_warc_headers,
        ),
        (7, "http://é.example/%s", None),
        (8, "", ""),
        (2**63 - 1, "http://e.example/", "long " * 200_000),
    ]


def write_corpus(data_dir: Path, documents=(), benchmark=(), pages=()) -> str:
    """Write the three tables as Parquet, adding metadata columns to documents, and return the directory path."""

    def write(
        table_name: str, rows: Iterable[tuple], **column_types: pa.DataType
    ) -> None:
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            data_dir / f"{table_name}.parquet",
        )

    int_type, string_type = pa.int64(), pa.string()
    documents = [(*row, None, "web", len(row[1] or "")) for row in documents]
    write(
        "documents",
        documents,
        doc_id=int_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=int_type,
    )
    write("benchmark", benchmark, item_id=int_type, text=string_type)
    write("pages", pages, page_id=int_type, url=string_type, html=string_type)
    return str(data_dir)


def read_rows(
    data_dir: str, table_name: str = "documents", num_columns: int = 2
) -> list[tuple]:
    """Read the first ``num_columns`` columns of a Parquet table as row tuples."""
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").columns[:num_columns]
    return list(zip(*(column.to_pylist() for column in columns)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``, using the name as its value."""
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row over the given columns (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
