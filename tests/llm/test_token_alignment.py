"""Token alignment against a plain version without windows, on small rows made up here."""

import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ridestar.llm import token_alignment
from ridestar.llm.bpe import default_tokenizer

TEXTS = [None, "", " ", "  two  spaces ", "Hello, world! It's 12,345.67 today.", "Hello, world!", "x" * 3000, "漢字かな交じり文 é😀 \x00 end",
         "a▁b", "<|endoftext|> and </s> are text", "line\nbreak\t tab\r\n", "naïve coöperation, Straße; é", "word " * 500, "ab" * 700 + " 🙂🙃" * 40]


def plain_alignment(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=default_tokenizer("piece_bpe_32k.model"))
    codes = token_alignment.byte_characters()
    rows = []
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(codes[c] for c in tokenizer.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(None)
            continue
        ends = [[sum(map(len, side[:i + 1])) for i in range(len(side))] if len(side) < 50 else list(_sums(side)) for side in (bytes_a, bytes_b)]
        groups, shared = [([], [])], set(ends[0]) & set(ends[1])
        by_end = defaultdict(lambda: ([], []))
        cuts = sorted(shared)
        for side, (ids, at) in enumerate(zip((a, b), ends)):
            place = 0
            for token, end in zip(ids, at):
                by_end[cuts[place]][side].append(token)
                place += end == cuts[place]
        groups = [by_end[c] for c in cuts]
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        shown = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(shown.encode()).hexdigest()))
    counts = Counter(pair for r in rows if r for pair in r[3])
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(r[0], r[1], r[2], r[3].total(), sum(n for p, n in r[3].items() if counts[p] == most[p[0]]),
             sum(n * counts[p] for p, n in r[3].items()), r[4]) if r else (0, 0, 0, 0, 0, 0, "") for r in rows]


def _sums(side):
    end = 0
    for token in side:
        end += len(token)
        yield end


def found_in(docs, common):
    aligned = token_alignment.align_texts(docs, default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model"))
    rows = token_alignment.score_links(aligned.select("doc_id", "aligned.*"), common).collect()
    return [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in sorted(rows, key=lambda r: r.doc_id)]


@pytest.mark.parametrize("common", [500_000, 20])
def test_alignment_equals_a_plain_version(spark, common):
    texts = TEXTS + TEXTS[4:6]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, aligned int").repartition(3)
    assert found_in(docs, common) == plain_alignment(texts)


def test_alignment_without_rows(spark):
    assert found_in(spark.createDataFrame([], "doc_id int, text string"), 10) == []


def test_alignment_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    found = sorted(map(tuple, token_alignment.alignment_table(spark, folder).collect()))
    assert found == [(d.doc_id, *row) for d, row in zip(docs, plain_alignment([d.text for d in docs]))]
