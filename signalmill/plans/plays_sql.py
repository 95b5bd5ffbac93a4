"""DuckDB queries for the play-scraping jobs. Assumes no nested tables and decodes only common HTML entities."""

from functools import reduce

_ENTITIES = {
    "&nbsp;": " ",
    "&eacute;": "é",
    "&middot;": "·",
    "&quot;": '"',
    "&#x27;": "''",
    "&amp;": "&",
}
_STRIPPED_TEXT = r"regexp_replace(regexp_replace(cell, '(?i)<br[^>]*>', ' ', 'g'), '<[^>]*>', '', 'g')"
_DECODED_TEXT = reduce(
    lambda sql, entity: f"replace({sql}, '{entity}', '{_ENTITIES[entity]}')",
    _ENTITIES,
    _STRIPPED_TEXT,
)


def _split_on_tag(markup: str, tag: str) -> str:
    """Build SQL that splits ``markup`` into fragments, each starting at an opening ``tag``."""
    return rf"string_split(regexp_replace({markup}, '(?i)(<{tag}[\s>])', chr(1) || '\1', 'g'), chr(1))[2:]"


CELLS = rf"""
visible AS (
    SELECT * REPLACE (regexp_replace(
        regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
        '(<\w+)(?:\s+[\w-]+="[^"]*")+', '\1', 'g') AS html)
    FROM play_pages),
page_tables AS (
    SELECT * EXCLUDE (html, parts), unnest(parts) AS markup, (generate_subscripts(parts, 1) - 1)::INT AS table_idx
    FROM (SELECT *, {_split_on_tag("html", "table")} AS parts FROM visible)),
table_rows AS (
    SELECT * EXCLUDE (markup, parts), unnest(parts) AS markup, (generate_subscripts(parts, 1) - 1)::INT AS row_idx
    FROM (SELECT *, {_split_on_tag("markup", "tr")} AS parts FROM page_tables)),
cells AS (
    SELECT * EXCLUDE (cell), cell ILIKE '<th%' AS is_header,
           trim(regexp_replace({_DECODED_TEXT}, '[\s\xa0]+', ' ', 'g')) AS cell_text
    FROM (SELECT * EXCLUDE (markup, parts), (generate_subscripts(parts, 1) - 1)::INT AS cell_idx,
                 regexp_replace(unnest(parts), '(?is)</t(d|h|r|able)>.*', '') AS cell
          FROM (SELECT *, {_split_on_tag("markup", "t[dh]")} AS parts FROM table_rows)))"""

PLAYS = f"""{CELLS},
plays AS (
    SELECT page_id, row_idx, gamecode, cell_text AS play_text, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           CASE WHEN contains(cell_text, 'TOUCHDOWN') THEN 'touchdown'
                WHEN contains(cell_text, 'Penalty') THEN 'penalty' END AS type,
           concat_ws(chr(10), cell_text, '#GameDay', '#PlayByPlay') AS tweet
    FROM cells WHERE table_idx = 5 AND cell_idx = 0 AND NOT is_header AND cell_text != '')"""

HTML_TABLE_CELLS = f"WITH {CELLS} SELECT page_id, table_idx, row_idx, cell_idx, is_header, cell_text FROM cells"

PLAY_TABLE_EXTRACT = (
    f"WITH {PLAYS} SELECT page_id, row_idx, gamecode, play_text FROM plays"
)

PLAY_DEDUPE = f"""
WITH {PLAYS}
SELECT gamecode, play_text, fetched_at, page_id, row_idx,
       count(*) OVER (PARTITION BY gamecode, play_text) AS n_seen
FROM plays QUALIFY row_number() OVER (PARTITION BY gamecode, play_text ORDER BY fetched_at, page_id, row_idx) = 1"""

LATEST_TWO_PLAYS = f"""
WITH {PLAYS}
SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY min(row_idx)))::INT AS place,
       min(row_idx) AS row_idx, play_text, type
FROM plays GROUP BY page_id, play_text, type QUALIFY place <= 2"""

GAME_PLAY_COUNTS = f"""
WITH {PLAYS}
SELECT gamecode, n_pages, count(DISTINCT play_text) AS n_plays,
       count(DISTINCT play_text) FILTER (type = 'touchdown') AS n_touchdowns,
       count(DISTINCT play_text) FILTER (type = 'penalty') AS n_penalties
FROM (SELECT gamecode, count(*) AS n_pages FROM play_pages GROUP BY ALL) LEFT JOIN plays USING (gamecode)
GROUP BY ALL"""
