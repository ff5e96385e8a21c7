"""roadspeed: road-speed readings, live and historical, as Spark jobs.

Live snapshots (JSON arrays of per-region readings) arrive as messages on a
message log; history arrives as delimited text files.  Both land in one main
table of readings.  Every job here is a DataFrame plan: parsing, validation,
enrichment and analytics run on executors, and the driver only plans.
"""

__version__ = "0.1.0"
