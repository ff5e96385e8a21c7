import hashlib
from base64 import b32encode

from roadspeed.llm.warc import file_system, read_archives, write_archives

PAGES = [(i, f"http://example.com/{i}", f"<p>{i % 7}</p>" * (1 + i % 5)) for i in range(200)] + [
    (1000, None, None), (1001, "http://example.com/a b\r\nX: y", ""), (5000, "u", "é\r\n\r\nWARC/1.1\r\n" * 50_000), (-3, "", "same"),
    (-9, "", "same")]
SCHEMA = "page_id long, url string, html string"


def expected():
    last = {}
    for page, _, html in PAGES:
        last[html or ""] = max(page, last.get(html or "", page))
    return {page: (len((html or "").encode()), b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                   "response" if last[html or ""] == page else "revisit", None if last[html or ""] == page else last[html or ""])
            for page, _, html in PAGES}


def test_round_trip_in_small_files(spark, workdir):
    manifest = write_archives(spark.createDataFrame(PAGES, SCHEMA), workdir + "/w", file_bytes=4_000, shard_bytes=40_000)
    assert manifest.count() > 3
    rows = read_archives(spark, workdir + "/w").collect()
    assert {r["page_id"]: tuple(r)[1:5] for r in rows} == expected() and len(rows) == len(PAGES)
    html = {page: (text or "").encode() for page, _, text in PAGES}
    assert all(bytes(r["payload"]) == html[r["page_id"]] for r in rows if r["record_type"] == "response")


def test_same_pages_give_the_same_files(spark, workdir):
    held = []
    for name, pages in (("a", PAGES), ("b", PAGES[::-1])):
        manifest = write_archives(spark.createDataFrame(pages, SCHEMA).repartition(5), f"{workdir}/{name}", file_bytes=4_000)
        system, folder = file_system(f"{workdir}/{name}")
        held.append({r["name"]: hashlib.sha256(system.open_input_stream(f"{folder}/{r['name']}", compression=None).read()).hexdigest()
                     for r in manifest.collect()})
    assert held[0] == held[1]


def test_no_pages(spark, workdir):
    write_archives(spark.createDataFrame([], SCHEMA), workdir + "/w")
    assert read_archives(spark, workdir + "/w").count() == 0


def test_small_payloads_are_stored_again(spark, workdir):
    write_archives(spark.createDataFrame(PAGES, SCHEMA), workdir + "/w", least_payload=1 << 30)
    assert {r["record_type"] for r in read_archives(spark, workdir + "/w").collect()} == {"response"}
