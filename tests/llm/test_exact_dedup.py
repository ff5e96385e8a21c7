import hashlib
import re

from roadspeed.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

ODD = ["a b", "a  b", "ab", "a b", None, "", " \t\n", "a b ", "long " * 9000, "long" * 9000, "A b", "a b"] + ["hot copy"] * 40


def expected(values):
    groups = {}
    for i, text in enumerate(values):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    out = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(values[i] or ""), i))
        for i in ids:
            out[i] = (keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())
    return out


def test_longest_then_smallest_id_stays(texts):
    found = {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates(texts(ODD)).collect()}
    assert found == expected(ODD)


def test_dropping_keeps_columns_and_one_row_of_each_group(texts):
    docs = texts(ODD)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, _, _, _ in expected(ODD).values()}


def test_empty_table(texts):
    assert exact_duplicates(texts([])).count() == 0


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "ab", "y"), (3, None, "z"), (3, None, "z"), (4, "c", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _dropped string")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]
