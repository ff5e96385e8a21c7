"""Endpoint fetches on executors, in batch and as a poll stream, over local files."""

import os

from roadspeed.sources import endpoint
from roadspeed.streaming import ingest, publish


def landed(workdir):
    urls = []
    for i, body in enumerate([b'[{"region": "\xc3\xa9"}]', b"[\xff]"]):
        path = os.path.join(workdir, f"e{i}.json")
        with open(path, "wb") as fh:
            fh.write(body)
        urls.append("file://" + path)
    return urls


def table(spark, urls):
    return spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "endpoint_id long, url string")


def test_batch_fetch_returns_bodies_unchanged(spark, workdir):
    urls = landed(workdir)
    fetched = endpoint.fetch_urls(table(spark, [*urls, "file:///no/such/file"]), tasks=3)
    assert fetched.rdd.getNumPartitions() == 3
    rows = {r.endpoint_id: r for r in fetched.collect()}
    assert [bytes(rows[i].body) for i in (0, 1)] == [b'[{"region": "\xc3\xa9"}]', b"[\xff]"]
    assert rows[2].body is None and rows[2].http_status is None and rows[2].error


def test_token_goes_with_web_requests_only():
    # A made-up token.
    assert endpoint.with_token("https://x.org/a.json?b=1", "t&k") == "https://x.org/a.json?b=1&%24%24app_token=t%26k"
    assert endpoint.with_token("http://x.org/a", "tk") == "http://x.org/a?%24%24app_token=tk"
    assert endpoint.with_token("file:///a", "tk") == "file:///a"
    assert endpoint.with_token("http://x.org/a", None) == "http://x.org/a"
    assert "tk" not in endpoint.fetch("http://no host/", 1.0, "tk")[4]


def test_restarted_stream_goes_on_with_the_next_poll(spark, workdir):
    urls = landed(workdir)
    # The third run comes within the same period as the second; a poll is missed before the last one.
    for now in (12_000, 13_200, 13_900, 16_000):
        stream = endpoint.poll_endpoints(spark, table(spark, urls), now=now, slots=3)
        ingest.run_to_end(publish.start_landing(stream, f"{workdir}/out", f"{workdir}/ck"))
    rows = spark.read.parquet(f"{workdir}/out").collect()
    assert sorted((r.poll, r.url) for r in rows) == sorted((p, u) for p in (10, 11, 13) for u in urls)
    assert len({r.poll_id for r in rows}) == len(rows)
