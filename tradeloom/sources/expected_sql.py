"""DuckDB SQL for the expected reader outputs. The HTML queries cover common markup, not the full HTML spec."""

from tradeloom.functions.expected_sql import WHITESPACE_PATTERN


def _unescape_html(expr: str) -> str:
    return f"replace(replace(replace({expr}, '&nbsp;', chr(160)), '&#44;', ','), '&amp;', '&')"


_HTML_WITHOUT_COMMENTS = "regexp_replace(html, '(?s)<!--.*?-->', '', 'g')"
_CELL_CONTENT = _unescape_html("regexp_replace(cell, '<[^>]*>', '', 'g')")

SCAN_HTML_TABLES = rf"""
WITH tables AS (
    SELECT page_id, regexp_extract({_HTML_WITHOUT_COMMENTS}, '(?is)<table\b.*?</table>') AS markup FROM source_pages
), table_rows AS (
    SELECT page_id, r.markup, r.n - 1 AS row_idx
    FROM tables, unnest(regexp_extract_all(tables.markup, '(?is)<tr\b.*?</tr>')) WITH ORDINALITY AS r(markup, n)
)
SELECT page_id, row_idx::INT AS row_idx, (n - 1)::INT AS col_idx,
       trim(regexp_replace({_CELL_CONTENT}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS cell_text,
       lower(cell[1:3]) = '<th' AS is_header
FROM table_rows, unnest(regexp_extract_all(markup, '(?is)<t[dh]\b.*?</t[dh]>')) WITH ORDINALITY AS c(cell, n)
"""

SCAN_WORKBOOK_LINKS = rf"""
WITH anchors AS (
    SELECT page_id, url, n, {_unescape_html("trim(value, chr(34) || chr(39))")} AS href
    FROM source_pages,
         unnest(regexp_extract_all({_HTML_WITHOUT_COMMENTS}, '(?is)<a(?:\s[^>]*?)?\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1))
             WITH ORDINALITY AS a(value, n)
    WHERE kind = 'index'
), merged AS (
    SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY n) - 1)::INT AS link_idx,
           CASE WHEN regexp_matches(href, '^[a-z]+://') THEN href
                WHEN href LIKE '//%' THEN regexp_extract(url, '^[a-z]+:') || href
                WHEN href LIKE '/%' THEN regexp_extract(url, '^[a-z]+://[^/]+') || href
                ELSE regexp_extract(url, '^[^?#]*/') || href END AS address
    FROM anchors WHERE href LIKE '%.xls' OR href LIKE '%.xlsx'
)
SELECT page_id, link_idx,
       list_reduce(string_split(address, '/'), lambda path, part: CASE part
           WHEN '.' THEN path
           WHEN '..' THEN regexp_replace(path, '([^/])/[^/]*$', '\1')
           ELSE path || '/' || part END) AS file_url,
       regexp_extract(address, '[^/]*$') AS file_name
FROM merged
"""

READABLE_DICTIONARY_ROWS = """
SELECT * FROM dict_sheet_rows QUALIFY count(error) OVER (PARTITION BY source_file, file_idx) = 0
"""

STACK_SHEETS_BY_HEADER = f"""
WITH sheets AS ({READABLE_DICTIONARY_ROWS})
SELECT source_file, file_idx, row_idx, cells[1] AS name_complex,
       cells[1 + list_position(header[2:], 'Вивіз')] AS export_text,
       cells[1 + list_position(header[2:], 'Ввіз')] AS import_text,
       cells[1 + list_position(header[2:], 'Name')] AS name_eng,
       cells[1 + list_position(header[2:], 'Примітка')] AS note
FROM sheets
LEFT JOIN (SELECT source_file, file_idx, cells AS header FROM sheets WHERE row_idx = 0) USING (source_file, file_idx)
WHERE row_idx > 0
"""

DATABASE_ROUND_TRIP = "SELECT * FROM etl_log"
