-- Each file's delimiter and header names with spaces removed and whole names mapped.
WITH heads AS (
    SELECT file_name,
           CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l
    FROM history_csv WHERE line_no = 0
), clean AS (
    SELECT file_name,
           CASE WHEN ends_with(l, chr(13)) THEN substr(l, 1, length(l) - 1) ELSE l END AS t
    FROM heads
), split AS (
    SELECT file_name, CASE WHEN contains(t, ';') THEN ';' ELSE ',' END AS delimiter, t
    FROM clean
)
SELECT file_name, delimiter,
       list_transform(string_split(t, delimiter), lambda x:
           CASE replace(x, ' ', '')
               WHEN 'REGION_ID' THEN '_REGION_ID'
               WHEN 'BUSCOUNT' THEN 'BUS_COUNT'
               WHEN 'NUMBEROFREADS' THEN 'NR'
               ELSE replace(x, ' ', '') END) AS names
FROM split
