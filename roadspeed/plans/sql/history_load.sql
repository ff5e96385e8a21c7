SELECT "TIME", "_REGION_ID", "BUS_COUNT", "NR", "SPEED" FROM {history_rows} AS h
