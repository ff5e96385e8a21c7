"""Jobs: the backfill, the batch reports and the per-folder entry points."""
