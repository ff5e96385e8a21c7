SELECT "_REGION_ID",
       CAST(regexp_extract("TIME", '^[^/]*/[^/]*/([0-9]{4})', 1) AS INTEGER) AS year,
       count(*) AS "rows",
       sum("BUS_COUNT") AS buses,
       sum("NR") AS reads,
       avg(CASE WHEN "BUS_COUNT" = 0 THEN 1.0 ELSE 0.0 END) AS empty_share,
       count(*) FILTER (WHERE "SPEED" < 0) AS no_data,
       CASE WHEN sum("BUS_COUNT") <> 0 THEN sum("NR") / sum("BUS_COUNT") END AS reads_per_bus
FROM {history_rows} AS h
GROUP BY 1, 2
