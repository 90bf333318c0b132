-- Parses "files". Exports may be Latin-1 and have their column names lower-cased.
decoded AS (
    SELECT * EXCLUDE (content, digits), try(decode(content)) IS NOT NULL AS is_utf8,
           coalesce(try(decode(unhex(digits))), array_to_string(
               [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(digits, '..')], '')) AS text
    FROM (SELECT *, regexp_replace(hex(content), '^EFBBBF', '') AS digits FROM files)
),
parsed AS (
    SELECT * EXCLUDE (text),
           [[nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
             FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
            FOR line IN regexp_split_to_array(text, '\r?\n') IF line <> ''] AS records
    FROM decoded
),
csv_files AS (
    SELECT * EXCLUDE (records), records[1] AS header, records[2:] AS body,
           CASE WHEN len(records) = 0 THEN 'no_header'
                WHEN list_max([len(cells) FOR cells IN records]) > len(records[1]) THEN 'long_row'
                WHEN NOT (is_utf8 OR is_export) THEN 'not_utf8' END AS problem
    FROM parsed
),
csv_rows AS (
    SELECT *, map([if(is_export, lower(name), name) FOR name IN header],
                  list_resize(cells, len(header))) AS field
    FROM (SELECT * EXCLUDE (body), unnest(body) AS cells FROM csv_files WHERE problem IS NULL)
)
