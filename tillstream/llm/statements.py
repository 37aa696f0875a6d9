"""DuckDB reference SQL for some of the queries, run against views named after the corpus tables."""

URL_VERDICTS_SQL = """
    WITH rules(host, path, verdict) AS (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
               ('net', '/es/', 'block'), ('net', '/fr/', 'block')
    ),
    parsed AS (
        SELECT row_number() OVER () AS row_no, page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parsed p
    LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

BENCHMARK_OVERLAP_SQL = r"""
    WITH texts AS (
        SELECT is_item, id, regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)
    ),
    widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
    windows AS (
        SELECT is_item, id, width, unnest(starts) AS start,
               unnest([array_to_string(words[first:first + width - 1], ' ') FOR first IN starts]) AS wording
        FROM (SELECT *, range(1, len(words) - width + 2) AS starts
              FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10))
    ),
    hits AS (
        SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
        FROM windows d JOIN windows i USING (wording)
        WHERE i.is_item AND NOT d.is_item
    ),
    totals AS (SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
    FROM texts LEFT JOIN totals USING (id)
    WHERE NOT is_item
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    sets AS (
        SELECT doc_id, list_distinct([array_to_string(words[first:first + 2], ' ')
                                      FOR first IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
        FROM texts
    ),
    held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS source, b.doc_id AS target
        FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets
        UNION
        SELECT doc_id, target FROM reached JOIN links ON other = source
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
