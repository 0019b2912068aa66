"""DuckDB reference queries for :mod:`airgauge.plans.pages`.

Pages are tokenized into tags and text, and nesting depth is computed with window functions. This
works for balanced or truncated HTML that uses common entities; other markup is tested separately.
"""

from airgauge.plans.common_sql import SPACE, trim_whitespace, to_utc

_ENTITIES = {
    "nbsp": "\xa0",
    "quot": '"',
    "reg": "®",
    "#174": "®",
    "#47": "/",
    "amp": "&",
}


def _decode_entities(text: str) -> str:
    for entity, character in _ENTITIES.items():
        text = f"replace({text}, '&{entity};', '{character}')"
    return text


def parse_vintage_date(text: str) -> str:
    """Return SQL that parses a catalog cell as an M/D/YYYY or ISO date, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN try_strptime({text}, '%m/%d/%Y')::DATE
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast({text} AS DATE) END"""


def _elements_cte(table: str) -> str:
    return f"""
    {table}_cut AS (
        SELECT page_id, regexp_extract_all(
            html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>|<[^>]*>|[^<]+') AS tokens
        FROM {table}
    ),
    {table}_tokens AS (
        SELECT page_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM {table}_cut
    ),
    {table}_texts AS MATERIALIZED (
        SELECT page_id, place, {_decode_entities("token")} AS piece
        FROM {table}_tokens WHERE token[1] <> '<'
    ),
    {table}_tags AS (
        SELECT *, token[2] <> '/' AS opens,
               sum(CASE WHEN token[2] = '/' THEN -1 ELSE 1 END)
                   OVER (PARTITION BY page_id ORDER BY place) + (token[2] = '/')::INT AS depth
        FROM {table}_tokens
        WHERE token[1] = '<' AND NOT regexp_matches(token, '(?i)^<(!|script|style|br|input)')
    ),
    {table}_elements AS MATERIALIZED (
        SELECT page_id, depth, lower(regexp_extract(token, '[A-Za-z0-9]+')) AS tag,
               nullif(regexp_extract(token, '(?i) id="([^"]*)"', 1), '') AS id, place AS starts,
               lead(place, 1, 2000000000) OVER (PARTITION BY page_id, depth ORDER BY place) AS ends
        FROM {table}_tags
        QUALIFY opens
    )
    """


def _is_descendant(descendant: str, ancestor: str) -> str:
    return f"""
        {descendant}.page_id = {ancestor}.page_id
        AND {descendant}.starts > {ancestor}.starts AND {descendant}.starts < {ancestor}.ends
    """


CATALOG_CTE = f"""
{_elements_cte("catalog_pages")},
html_tables AS (SELECT * FROM catalog_pages_elements WHERE tag = 'table'),
result_tables AS (
    SELECT t.* FROM html_tables t JOIN html_tables layout ON {_is_descendant("t", "layout")}
    QUALIFY row_number() OVER (PARTITION BY t.page_id ORDER BY t.starts) = 1
),
table_rows AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.page_id ORDER BY r.starts) - 1 AS position
    FROM catalog_pages_elements r JOIN result_tables t ON {_is_descendant("r", "t")}
    WHERE r.tag = 'tr'
),
fifth_cells AS (
    SELECT c.*, r.position FROM catalog_pages_elements c JOIN table_rows r ON {_is_descendant("c", "r")}
    WHERE c.tag = 'td'
    QUALIFY row_number() OVER (PARTITION BY c.page_id, r.position ORDER BY c.starts) = 5
),
fifth_texts AS (
    SELECT c.page_id, position, trim(regexp_replace(
               coalesce(string_agg(piece, '' ORDER BY place), ''), '{SPACE}+', ' ', 'g')) AS text
    FROM fifth_cells c LEFT JOIN catalog_pages_texts t
      ON t.page_id = c.page_id AND place BETWEEN starts AND ends
    GROUP BY ALL
),
catalog_rows AS (
    SELECT page_id, position::INT AS position, adapter_driver, {to_utc("fetched_at")} AS fetched_at,
           text AS last_updated, {parse_vintage_date("text")} AS updated_on
    FROM table_rows LEFT JOIN fifth_texts USING (page_id, position)
    JOIN catalog_pages USING (page_id)
    WHERE position > 0
),
hits AS (
    SELECT * FROM catalog_rows WHERE position = 1 AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY adapter_driver ORDER BY fetched_at DESC, page_id DESC) = 1
)
"""

RELEASES_CTE = f"""
{_elements_cte("release_pages")},
worded AS MATERIALIZED (
    SELECT e.page_id, depth, tag, starts, ends,
           coalesce(string_agg({trim_whitespace("piece")}, '' ORDER BY place), '') AS text
    FROM release_pages_elements e LEFT JOIN release_pages_texts t
      ON t.page_id = e.page_id AND place BETWEEN starts AND ends
    WHERE tag IN ('p', 'ul', 'li', 'option')
    GROUP BY ALL
),
list_entries AS (
    SELECT u.page_id, u.starts AS list_starts, i.starts, i.text
    FROM worded u JOIN worded i ON {_is_descendant("i", "u")}
    WHERE u.tag = 'ul' AND i.tag = 'li'
),
paragraphs AS (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY starts) AS paragraph_no
    FROM worded WHERE tag = 'p'
),
markers AS (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY starts)::INT AS marker_no
    FROM paragraphs WHERE contains(text, 'Purpose')
),
list_items AS (
    SELECT m.page_id,
           row_number() OVER (PARTITION BY m.page_id ORDER BY marker_no, list_starts, e.starts)::INT
               AS item_no,
           marker_no, e.text
    FROM markers m JOIN list_entries e ON e.page_id = m.page_id AND list_starts > m.starts
),
pickers AS (
    SELECT * FROM release_pages_elements WHERE tag = 'select' AND id = 'version-driver-select'
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY starts) = 1
),
page_versions AS (
    SELECT o.page_id, arg_min(o.text, o.starts) AS version
    FROM worded o JOIN pickers s ON {_is_descendant("o", "s")}
    WHERE o.tag = 'option'
    GROUP BY ALL
)
"""

CATALOG_RESULT_ROWS = f"WITH {CATALOG_CTE} SELECT * FROM catalog_rows"

VINTAGE_CACHE_UPSERT = f"""
WITH {CATALOG_CTE},
searches AS (
    SELECT adapter_driver, count(*) AS lookups, {to_utc("max(fetched_at)")} AS last_fetched_at
    FROM catalog_pages GROUP BY adapter_driver
)
SELECT searches.*, page_id AS hit_page_id, coalesce(last_updated, 'Not Found') AS vintage_raw,
       updated_on AS driver_vintage
FROM searches LEFT JOIN hits USING (adapter_driver)
"""

RELEASE_PAGE_BLOCKS = f"""
WITH {RELEASES_CTE},
lists AS (
    SELECT page_id, list_starts, list(text ORDER BY starts) AS items FROM list_entries GROUP BY ALL
)
SELECT b.page_id, row_number() OVER (PARTITION BY b.page_id ORDER BY b.starts)::INT AS position,
       b.tag, parent.id AS parent_id, b.text, coalesce(items, []) AS items
FROM worded b
LEFT JOIN release_pages_elements parent ON {_is_descendant("b", "parent")} AND parent.depth = b.depth - 1
LEFT JOIN lists ON lists.page_id = b.page_id AND list_starts = b.starts
WHERE b.tag <> 'li'
"""

RELEASE_LIST_ITEMS = f"WITH {RELEASES_CTE} SELECT * FROM list_items"

RELEASE_INFO = f"""
WITH {RELEASES_CTE},
followers AS (
    SELECT m.page_id, marker_no, p.paragraph_no - m.paragraph_no AS distance, p.text
    FROM markers m JOIN paragraphs p USING (page_id)
    WHERE distance BETWEEN 1 AND 3
),
notes AS (
    SELECT page_id, arg_max(text, marker_no) FILTER (distance = 1) AS purpose,
           list(text ORDER BY marker_no, distance) FILTER (distance > 1) AS extra
    FROM followers GROUP BY page_id
),
adapters AS (
    SELECT page_id, string_agg(text, '<br>' ORDER BY item_no) AS joined
    FROM list_items GROUP BY page_id
)
SELECT page_id, coalesce(version, 'Not Found') AS latest_driver_version,
       coalesce(purpose, 'Purpose section not found.') AS purpose,
       coalesce(extra[1], '') AS additional_info_1, coalesce(extra[2], '') AS additional_info_2,
       coalesce(joined[:325], '') AS supported_adapters
FROM release_pages
LEFT JOIN page_versions USING (page_id)
LEFT JOIN notes USING (page_id)
LEFT JOIN adapters USING (page_id)
"""

RELEASE_VERSION_HISTORY = f"""
WITH {RELEASES_CTE},
sightings AS (
    SELECT url, {to_utc("fetched_at")} AS fetched_at, arg_max(version, page_id) AS version
    FROM release_pages JOIN page_versions USING (page_id)
    WHERE version <> 'Not Found'
    GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY url, version ORDER BY fetched_at) AS island
    FROM sightings
)
SELECT url, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY min(fetched_at)) AS valid_to,
       version, count(*) AS fetches
FROM islands GROUP BY url, version, island
"""
