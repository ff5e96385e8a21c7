-- Rejected history data lines with their field count and the fields at fault.
WITH bom AS (
    SELECT file_name, line_no, line,
           CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l
    FROM history_csv
), clean AS (
    SELECT file_name, line_no, line,
           CASE WHEN ends_with(l, chr(13)) THEN substr(l, 1, length(l) - 1) ELSE l END AS t
    FROM bom
), heads AS (
    SELECT file_name, CASE WHEN contains(t, ';') THEN ';' ELSE ',' END AS d
    FROM clean WHERE line_no = 0
), data AS (
    SELECT c.file_name, c.line_no, c.line, string_split(c.t, coalesce(h.d, ',')) AS f
    FROM clean c LEFT JOIN heads h ON c.file_name = h.file_name
    WHERE c.line_no > 0 AND c.t <> ''
), checked AS (
    SELECT file_name, line_no, line, CAST(len(f) AS INTEGER) AS n_fields,
           CASE WHEN len(f) = 5 THEN list_sort(list_filter([
               CASE WHEN f[1] = '' THEN 'TIME' END,
               CASE WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN '_REGION_ID' END,
               CASE WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'BUS_COUNT' END,
               CASE WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') OR TRY_CAST(f[4] AS BIGINT) IS NULL THEN 'NR' END,
               CASE WHEN NOT regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'SPEED' END
           ], lambda x: x IS NOT NULL)) ELSE CAST([] AS VARCHAR[]) END AS bad_fields
    FROM data
)
SELECT file_name, line_no, n_fields, bad_fields, line AS raw
FROM checked
WHERE n_fields <> 5 OR len(bad_fields) > 0
