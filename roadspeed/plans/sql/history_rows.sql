-- Accepted history rows: BOM and trailing CR removed, empty lines skipped,
-- the file's delimiter from its header, five fields, strict numbers.
WITH bom AS (
    SELECT file_name, line_no,
           CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l
    FROM history_csv
), clean AS (
    SELECT file_name, line_no,
           CASE WHEN ends_with(l, chr(13)) THEN substr(l, 1, length(l) - 1) ELSE l END AS t
    FROM bom
), heads AS (
    SELECT file_name, CASE WHEN contains(t, ';') THEN ';' ELSE ',' END AS d
    FROM clean WHERE line_no = 0
), data AS (
    SELECT c.file_name, c.line_no, string_split(c.t, coalesce(h.d, ',')) AS f
    FROM clean c LEFT JOIN heads h ON c.file_name = h.file_name
    WHERE c.line_no > 0 AND c.t <> ''
)
SELECT f[1] AS "TIME",
       TRY_CAST(f[2] AS BIGINT) AS "_REGION_ID",
       TRY_CAST(f[3] AS BIGINT) AS "BUS_COUNT",
       TRY_CAST(f[4] AS BIGINT) AS "NR",
       TRY_CAST(f[5] AS DOUBLE) AS "SPEED"
FROM data
WHERE len(f) = 5 AND f[1] <> ''
  AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND regexp_full_match(f[4], '[+-]?[0-9]+')
  AND regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
