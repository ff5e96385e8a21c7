WITH t AS (
    SELECT "_REGION_ID", hour(try_strptime("TIME", '%m/%d/%Y %I:%M:%S %p')) AS h
    FROM {history_rows} AS hr
    WHERE regexp_full_match("TIME", '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
)
SELECT "_REGION_ID",
       count(*) FILTER (WHERE h = 0) AS h00, count(*) FILTER (WHERE h = 1) AS h01,
       count(*) FILTER (WHERE h = 2) AS h02, count(*) FILTER (WHERE h = 3) AS h03,
       count(*) FILTER (WHERE h = 4) AS h04, count(*) FILTER (WHERE h = 5) AS h05,
       count(*) FILTER (WHERE h = 6) AS h06, count(*) FILTER (WHERE h = 7) AS h07,
       count(*) FILTER (WHERE h = 8) AS h08, count(*) FILTER (WHERE h = 9) AS h09,
       count(*) FILTER (WHERE h = 10) AS h10, count(*) FILTER (WHERE h = 11) AS h11,
       count(*) FILTER (WHERE h = 12) AS h12, count(*) FILTER (WHERE h = 13) AS h13,
       count(*) FILTER (WHERE h = 14) AS h14, count(*) FILTER (WHERE h = 15) AS h15,
       count(*) FILTER (WHERE h = 16) AS h16, count(*) FILTER (WHERE h = 17) AS h17,
       count(*) FILTER (WHERE h = 18) AS h18, count(*) FILTER (WHERE h = 19) AS h19,
       count(*) FILTER (WHERE h = 20) AS h20, count(*) FILTER (WHERE h = 21) AS h21,
       count(*) FILTER (WHERE h = 22) AS h22, count(*) FILTER (WHERE h = 23) AS h23,
       count(*) FILTER (WHERE h IS NOT NULL) AS total
FROM t
WHERE h IS NOT NULL
GROUP BY "_REGION_ID"
