"""A content-addressed archive of WARC 1.1 records.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed
by their SHA-256 ``address``. ``headers`` stores the exact bytes preceding each record's payload,
along with that address. Joining on ``address`` reconstructs the records.
"""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    expr,
    format_string,
    isnull,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from stargauge.llm.frames import text_or_empty, workspace
from stargauge.operators.lookup import lookup

_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's conv() emits the base32hex alphabet, while WARC digests use standard RFC 4648 base32.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HEADERS_SCHEMA = "header binary, address binary, has_payload boolean"
_PAYLOADS_SCHEMA = "address binary, payload binary"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a new archive with one record, captured at ``date``, per ``page_id, url, html`` row.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the lowest
    id becomes a response record and the rest become revisit records. Rows tied for the lowest id,
    such as duplicates, are all responses, and null ids sort last. A null html or url is treated as
    empty. Line breaks in a url are percent-encoded. Other columns are ignored, payloads are never
    truncated, and empty input produces an empty archive.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), _content_address(payload)
    )
    with workspace(pages.sparkSession) as scratch:
        digests = scratch.keep(
            pages.withColumns(
                {"size": octet_length("payload"), "sha1": base32_sha1(col("payload"))}
            ).drop("payload")
        )
        first_page = F.min(struct(isnull("page_id").alias("unnamed"), "page_id", "url"))
        originals = scratch.keep(
            digests.groupBy("address").agg(first_page.alias("original"))
        )
        is_response = expr("page_id <=> original.page_id") | (
            col("size") < min_revisit_bytes
        )
        classified = lookup(digests, originals, "address").withColumn(
            "has_payload", is_response
        )
        _write(classified.withColumn("header", _build_page_header(date)), pages, folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Write a new archive from existing WARC records in the binary column ``record``.

    The payload is everything after the WARC header and, for HTTP messages, the HTTP header. Null
    records are skipped, and values without valid WARC framing raise an error.
    """
    text = decode("record", "ISO-8859-1")
    header_pattern = r"(?s)\AWARC/.*?\r\n\r\n(?:HTTP/.*?\r\n\r\n)?(?=.*\r\n\r\n\z)"
    with_header_size = records.dropna(subset="record").select(
        "record", length(regexp_extract(text, header_pattern, 0)).alias("size")
    )
    payload = expr(
        f"substring(record, size + 1, length(record) - size - {len(_BLANK_LINE)})"
    )
    parsed = with_header_size.select(
        expr(
            "if(size > 0, substring(record, 1, size), raise_error('no WARC record')) AS header"
        ),
        payload.alias("payload"),
        _content_address(payload),
        lit(True).alias("has_payload"),
    )
    with workspace(records.sparkSession):
        _write(parsed, parsed, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``record`` byte for byte, plus its full ``payload``, which revisit records omit.

    A payload that is missing or fails its checksum raises an error.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(join(folder, "headers"))
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(join(folder, "payloads"))
    valid_payloads = payloads.filter(_content_address(col("payload")) == col("address"))
    payload_error = raise_error(
        concat(lit("missing or damaged payload "), F.hex("address"))
    )
    payload = coalesce("payload", payload_error)
    body = when(col("has_payload"), payload).otherwise(lit(b""))
    record = concat("header", body, lit(_BLANK_LINE.encode()))
    return lookup(headers, valid_payloads, "address").select(
        record.alias("record"), payload.alias("payload")
    )


def export_warc_files(records: DataFrame, folder: str) -> None:
    """Write ``record`` rows as gzipped WARC files, one per partition, for other tools to read."""
    unterminated = expr(
        f"string(substring(record, 1, length(record) - {len(_BLANK_LINE)}))"
    )
    records.select(unterminated).write.text(
        folder, compression="gzip", lineSep=_BLANK_LINE
    )


def extract_header_field(record: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = substring_index(record.cast("string"), _BLANK_LINE, 1)
    return nullif(regexp_extract(header, rf"(?i)\r\n{name}: *([^\r]*)", 1), lit(""))


def extract_page_id(record_id: Column) -> Column:
    """Parse the page id from a record id written by :func:`archive_pages`."""
    return regexp_extract(record_id, r"^<urn:x-page:(-?\d+):", 1).try_cast("long")


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, the format used in WARC headers."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"))
    return translate(array_join(digits, ""), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256)).alias("address")


def _write(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write both archive tables, deduplicating payloads by content and rejecting hash collisions.

    The headers are written last, so they mark the archive as complete.
    """
    path = join(folder, "payloads")
    payloads.select("address", "payload").distinct().write.parquet(
        path, compression="zstd"
    )
    stored = payloads.sparkSession.read.schema(_PAYLOADS_SCHEMA).parquet(path)
    if not stored.groupBy("address").count().filter("count > 1").isEmpty():
        raise RuntimeError(f"different payloads in {path} have the same digest")
    headers = headers.select("header", "address", "has_payload")
    headers.write.parquet(join(folder, "headers"), compression="zstd")


def _format_record_id(page_id_col: str, url_col: str) -> Column:
    capture_hash = F.hex(xxhash64(url_col, "address"))
    return format_string(
        "<urn:x-page:%s:%s>", col(page_id_col).cast("string"), capture_hash
    )


def _build_page_header(date: str) -> Column:
    is_revisit = ~col("has_payload")
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    url = regexp_replace(regexp_replace(text_or_empty("url"), "\r", "%0D"), "\n", "%0A")
    warc_header = _format_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _format_record_id("page_id", "url"),
            "WARC-Date": lit(date),
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(
                is_revisit, _format_record_id("original.page_id", "original.url")
            ),
            "WARC-Truncated": when(is_revisit, "length"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    return concat(warc_header, http_header).cast("binary")


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a CRLF-delimited header block, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(_BLANK_LINE))
