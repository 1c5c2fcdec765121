"""Removal of repeated passages against a plain count of all windows, on small rows made up here."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ridestar.llm import repeated_passages


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def plain_removal(texts, window):
    held = [words_of(t) for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in held for i in range(len(w) - window + 1))
    out = []
    for words in held:
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for k in range(window)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_texts():
    pick = random.Random(3)
    prose = lambda n, own=400: [f"w{pick.randrange(own)}" for _ in range(n)]
    shared = prose(60)
    texts = [" ".join(prose(40) + shared + prose(30)) for _ in range(12)]
    texts += [" ".join(shared[:35]), " ".join(shared[5:39]), "\n".join(shared[10:50])]  # a whole window, one word less, other spaces
    near = prose(300)
    texts += [" ".join(near[:i] + ["changed"] + near[i + 1:]) for i in range(0, 300, 9)]
    texts += ["same " * 3000, "a b c " * 40, " ".join(shared + ["between"] + shared), " ".join(prose(5000, 5000))]
    texts += [None, "", " \n", "one", "é 漢 " * 20, texts[0], texts[0]]
    return texts


@pytest.mark.parametrize("crowded", [20_000, 3])
@pytest.mark.parametrize("window", [35, 6])
def test_removal_equals_a_plain_count(spark, window, crowded):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id int, text string, key string, row int").repartition(4)
    found = repeated_passages.remove_repeated_passages(docs, window, crowded=crowded)
    assert found.columns == ["doc_id", "text", "key", "row", "passages"]
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    assert [tuple(r.passages) for r in rows] == plain_removal(texts, window)
    assert {(r.key, r.row) for r in rows} == {("own", 1)}


def test_removal_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert repeated_passages.remove_repeated_passages(docs).count() == 0


def test_passages_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    wanted = [(d.doc_id, n, gone, hashlib.sha256(kept.encode()).hexdigest())
              for d, (n, gone, kept) in zip(docs, plain_removal([d.text for d in docs], 35))]
    assert any(w[2] for w in wanted)
    assert sorted(map(tuple, repeated_passages.passage_table(spark, folder).collect())) == sorted(wanted)
