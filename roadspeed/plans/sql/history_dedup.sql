SELECT "TIME", "_REGION_ID", "BUS_COUNT", "NR", "SPEED", count(*) AS copies
FROM {history_rows} AS h
GROUP BY "TIME", "_REGION_ID", "BUS_COUNT", "NR", "SPEED"
