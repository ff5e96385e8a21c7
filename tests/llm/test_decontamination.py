import re

from roadspeed.llm.decontamination import benchmark_overlap, drop_contaminated

LONG = " ".join(f"w{i}" for i in range(30))
ITEMS = [(1, LONG), (2, "Tiny Item"), (3, None), (10, "..."), (2, "Tiny Item"), (5, "x " * 14)]
DOCS = [
    "before, " + " ".join(f"W{i}" for i in range(5, 25)) + " after", " ".join(f"w{i}" for i in range(12)),
    "a tiny-item here and tiny item again", None, "", "é tiny É item", "x " * 40, "x " * 12, ("pad " * 400) + LONG[:60],
    "tiny " + "pad " * 60 + "tiny item",
]


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(docs, items, window=13):
    out = {}
    for i, text in enumerate(docs):
        have, hit, found = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            size = min(window, len(wanted))
            for k in range(len(wanted) - size + 1 if wanted else 0):
                for at in range(len(have) - size + 1):
                    if have[at:at + size] == wanted[k:k + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        out[i] = (len(have), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(have))
    return out


def test_matches_brute_force(spark, texts):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in benchmark_overlap(texts(DOCS), items).collect()}
    assert found == expected(DOCS, ITEMS)


def test_keys_in_parts_give_the_same_rows(spark, texts):
    from roadspeed.llm.decontamination import benchmark_matches

    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    whole = benchmark_matches(texts(DOCS), items).collect()
    assert sorted(benchmark_matches(texts(DOCS), items, keys_at_once=1).collect()) == sorted(whole)


def test_empty_tables_and_clean_documents(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r["contaminated"] for r in benchmark_overlap(texts(DOCS), none).collect()} == {False}
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert benchmark_overlap(texts([]), items).count() == 0
    kept = {r["doc_id"] for r in drop_contaminated(texts(DOCS), items).collect()}
    assert kept == {i for i, row in expected(DOCS, ITEMS).items() if not row[3]}
