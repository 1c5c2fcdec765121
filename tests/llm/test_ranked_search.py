"""The dual-tree search against a plain ranking of all pairs, on small rows made up here."""

import math
import random
import re
from collections import Counter

from ridestar.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [c.total() for _, c in held if c]
    n, total = len(sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, counts in held:
            m = 25 + 75 * counts.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(text) if counts[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, *_, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def made_up_rows():
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("Ba", "ke", "é", "漢", "9") for b in range(30)]
    text = lambda n: pick.choice([" ", "\n", "-", " , "]).join(pick.choice(words) for _ in range(n))
    docs = [(i, text(pick.randint(1, 60))) for i in range(700)]
    docs += [(800, None), (801, ""), (802, "--- !"), (803, text(9000)), docs[3], (None, docs[5][1]), (900, docs[5][1]), (4, "Zulu zulu")]
    items = [(i, text(pick.randint(1, 12))) for i in range(30)]
    items += [(40, None), (41, ""), (42, "zulu"), (43, "unknownterm"), (44, docs[5][1]), (None, docs[7][1])]
    return docs, items


def test_best_matches_equal_a_plain_ranking(spark, monkeypatch):
    docs, items = made_up_rows()
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string")
    wanted = plain_ranking(docs, items, 10)
    assert sorted(map(tuple, ranked_search.best_matches(rows, asked).collect()), key=str) == wanted
    # The same in several blocks of items, with small branches.
    monkeypatch.setattr(ranked_search, "CELLS", 900)
    assert sorted(map(tuple, ranked_search.best_matches(rows, asked).collect()), key=str) == wanted


def test_search_without_documents_or_items(spark):
    docs, items = made_up_rows()
    some = spark.createDataFrame(docs[:5], "doc_id long, text string")
    asked = spark.createDataFrame(items[:5], "item_id long, text string")
    assert ranked_search.best_matches(some.limit(0), asked).count() == 0
    assert ranked_search.best_matches(some, asked.limit(0)).count() == 0


def test_search_over_documents(spark, data_dir):
    found = ranked_search.search_table(spark, f"{data_dir}/sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 10)
