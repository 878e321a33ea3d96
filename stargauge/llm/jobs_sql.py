"""DuckDB reference queries for the corpus jobs, comparing full payloads and full word windows.

The queries assume that ``page_id`` and ``doc_id`` are unique and non-null.
"""

from string import ascii_lowercase, ascii_uppercase

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest FROM pages
), records AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ('0b' || substr(unhex(digest)::BIT::VARCHAR, 5 * i + 1, 5))::INTEGER
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM records
"""

_FOLDED_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_FOLDED_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_FOLDED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM items WHERE width > 0
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM docs
), stretches AS (
    SELECT
        doc_id,
        start,
        list(word) OVER following AS ahead,
        unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
    FROM places
    WINDOW following AS (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    )
), doc_windows AS (
    SELECT doc_id, start, array_to_string(ahead[:width], ' ') AS passage FROM stretches
), covered AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM doc_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT
        doc_id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listing
    FROM covered GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listing, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs
), windows AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER following AS passage
    FROM places
    WINDOW following AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    )
    QUALIFY count(*) OVER following = 13
), seen_earlier AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT doc_id, unnest(range(start, start + 13)) AS place FROM seen_earlier
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

_FOLDED_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array({_FOLDED_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest(range(1, 6)) AS width
    FROM pieces
), occurrences AS (
    SELECT lang, width, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM split
), totals AS (
    SELECT lang, count(*) AS n FROM occurrences WHERE width = 1 GROUP BY lang
), frequent AS (
    SELECT lang, width, phrase, count(*) AS a FROM occurrences GROUP BY ALL HAVING a >= 100
), cuts AS (
    SELECT lang, phrase, a, split(phrase, ' ') AS words, unnest(range(1, width)) AS k
    FROM frequent own
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = own.lang AND longer.width > own.width AND longer.a >= own.a
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), weakest AS (
    SELECT
        cuts.lang, cuts.phrase, cuts.a, head.a AS l, rest.a AS r, n,
        (1000 * cuts.a::HUGEINT * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent rest
        ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
