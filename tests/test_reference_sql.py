"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from roadspeed.plans import reports
from roadspeed.plans import sql as refsql

TABLES = ["history_csv", "endpoint_polls"]
JOBS = ["history_load", "history_dedup", "bus_coverage_yearly", "unchanged_polls",
        "hourly_count_pivot", "history_rejects", "header_normalize"]


def norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v)
                 else tuple(v) if isinstance(v, list) else v for v in row)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted(norm(r) for r in con.execute(refsql.load(name)).fetchall())
    got_df = getattr(reports, name)(spark, folder)
    got = sorted(norm(tuple(r)) for r in got_df.collect())
    assert got == expected


def test_republished_snapshots_match_reference_sql(spark, data_root):
    folder = f"{data_root}/sf0.1"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW feed_messages AS SELECT * FROM read_parquet('{folder}/feed_messages.parquet')")

    def plain(row):
        return tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else
                     tuple(v) if isinstance(v, list) else v for v in row)

    expected = sorted(plain(r) for r in con.execute(refsql.load("republished_snapshots")).fetchall())
    got = sorted(plain(tuple(r)) for r in reports.republished_snapshots(spark, folder).collect())
    assert len(expected) > 0
    assert got == expected


def test_poll_gaps_match_reference_sql(spark, data_root):
    folder = f"{data_root}/sf0.1"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW endpoint_polls AS SELECT * FROM read_parquet('{folder}/endpoint_polls.parquet')")

    def plain(row):
        return tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in row)

    expected = sorted(plain(r) for r in con.execute(refsql.load("poll_gaps")).fetchall())
    got = sorted(plain(tuple(r)) for r in reports.poll_gaps(spark, folder).collect())
    assert got == expected
