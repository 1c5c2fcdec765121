"""Operators on documents against plain Python versions, on small rows made up here."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from ridestar.llm import (chat, decontamination, line_rules, personal_data, pieces, quality_model, sharding, simhash,
                          token_counts, token_files)
from ridestar.llm.bpe import BpeEncoder, default_tokenizer, read_vocabulary
from ridestar.operators.graph import connected_groups

SCHEMA = "doc_id long, text string, lang string, source string, shard string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "si") for b in ("n", "ter", "sh", "ly", "ing", "do")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def odd_texts():
    long = prose(1, 6000)
    return [None, "", "  \n\t", "one", "two words", prose(2, 40), prose(2, 40), prose(3, 200), prose(3, 199) + " end",
            long, "x" * 5000, "é漢😀 <|endoftext|> a  b \n c", "a\n \n b", prose(4, 30) + "\n" + prose(4, 30), "▁ 1.5, ok!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "h", "own") for i, t in enumerate(odd_texts())]
    rows += [rows[5], (None, prose(9, 50), "en", None, None), (None, None, None, None, None), (7, prose(10, 50), "en", "h", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_print(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, none):
    got = simhash.near_duplicates(docs).collect()
    rows = [(r.doc_id, plain_print(r.text)) for r in docs.collect()]
    assert sorted((str(r.doc_id), r.fingerprint) for r in got) == sorted((str(i), f"{p:016x}") for i, p in rows)
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (rows[a][1] ^ rows[b][1]).bit_count() <= 2:
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    expected = {(rows[i][0], f"{rows[i][1]:016x}"): least[g] for i, g in enumerate(group)}
    assert all(expected[r.doc_id, r.fingerprint] == r.component_id for r in got)
    assert simhash.near_duplicates(none).count() == 0


def test_groups_that_share_an_id_keep_one_text_each(spark):
    a, b, c = (prose(i, 300) for i in (31, 32, 33))
    rows = [(0, a), (5, a + " end"), (0, b), (6, b), (None, c), (None, c + " end"), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", "h", "x") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text.removesuffix(" end")) for r in kept) == sorted([("0", a), ("0", b), ("None", c)])


@pytest.mark.parametrize("crowded", [1, 256])
def test_close_prints_lose_no_pair(spark, crowded):
    pick = random.Random(5)
    base = pick.getrandbits(64)
    prints = {base ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for _ in range(60)} | {pick.getrandbits(64) for _ in range(50)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = simhash.close_prints(spark.createDataFrame([(p,) for p in signed], "print long"), crowded=crowded).collect()
    close = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {tuple(r) for r in got} == close and len(got) == len(close)


def test_connected_groups_follow_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(230)] + [(1000, 1001), (5000, 5000)]
    heads = {r.node: r.head for r in connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert len({heads[i] for i in range(231)}) == 1 and heads[1000] == heads[1001] != heads[0] and 5000 not in heads


def test_text_counts_match_plain_python(docs):
    got = docs.select("text", *[c.alias(n) for n, c in line_rules.text_counts(
        line_rules.F.coalesce("text", line_rules.F.lit(""))).items()]).collect()
    for r in got:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = defaultdict(list)
        for i in range(len(words) - 7):
            runs[tuple(words[i:i + 8])].append(i)
        inside = {k for at in runs.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_frequent_lines_go_and_copies_do_not_count(spark, none):
    menu, copied = "Home News 12 Contact", prose(20, 60)
    rows = [(i, f"{menu}\n{prose(i, 30)}", "en", "a", "x") for i in range(5)] + [(9, copied, "en", "a", "x")] * 6
    rows += [(20, f"home  news 7 contact\n{prose(50, 30)}", "en", "b", "x"), (21, None, None, None, None)]
    got = line_rules.remove_frequent_lines(spark.createDataFrame(rows, SCHEMA), max_docs=4).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.clean_text == (prose(r.doc_id, 30) if r.doc_id < 5 else r.text or "")
    judged = line_rules.judge_documents(spark.createDataFrame(rows, SCHEMA), max_docs=4).collect()
    assert sorted((r.doc_id, r.n_removed) for r in judged) == sorted((r[0], 4 * (r[0] < 5)) for r in rows)
    assert line_rules.remove_frequent_lines(none).count() == line_rules.judge_documents(none).count() == 0


@pytest.mark.parametrize("size", [200, 1000])
def test_frequent_lines_are_the_same_at_any_size(spark, size):
    notice, rare = "all rights reserved by the owner", "see the other page"
    body = [prose(1000 + i, 30) for i in range(size)]
    rows = [(i, "\n".join([notice] * (i % 10 == 0) + [rare] * (i % 40 == 1) + [t]), "en", "a", "x") for i, t in enumerate(body)]
    rows += [rows[0]] * 5
    got = line_rules.remove_frequent_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.clean_text == (body[r.doc_id] if r.doc_id % 10 == 0 else r.text)


def test_pages_of_boilerplate_go_but_for_one(spark):
    notices = [prose(70 + k, 15) for k in range(3)]
    rows = [(i, "\n".join([*notices, prose(i, 22)]), "en", "a", "x") for i in range(100)]
    rows += [(1000 + i, prose(2000 + i, 40), "en", "a", "x") for i in range(50)]
    # Documents made of different numbers have no line in common.
    rows += [(2000 + i, prose(3000 + i, 30) + "\n" + " ".join(str(97 * i + k) for k in range(40)), "en", "b", "x") for i in range(40)]
    kept = {r.doc_id for r in line_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {0, *range(1000, 1050), *range(2000, 2040)}


def test_personal_data_open_and_in_disguise(docs, none, spark):
    # Made-up addresses and numbers.
    cases = {
        "write a.b@mail.example.org now": [("email", "a.b@mail.example.org")],
        "jo (at) example (dot) com": [("email", "jo (at) example (dot) com")],
        "jo at mail dot example dot com": [("email", "jo at mail dot example dot com")],
        "plus one five five five one two three four five six seven": [("phone", "plus one five five five one two three four five six seven")],
        "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ": [("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ")],
        "é 10.0.0.1 and 300.1.1.1": [("ip", "10.0.0.1")],
        f"1.{'0' * 5000}.2.3": [("ip", f"1.{'0' * 5000}.2.3")],
        "4539 5787 6362 1486": [("card", "4539 5787 6362 1486")],
        "look at the dot on the page, one two three": [],
    }
    for text, expected in cases.items():
        base = personal_data.personal_data(text)
        assert [(k, text[a:b]) for k, a, b in base + personal_data.disguised(text, base)] == expected
    got = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in cases], "text string")).collect()
    assert got[0].found.masked == "write [email] now" and got[-1].found.masked == got[-1].text
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(none).count() == 0


@pytest.mark.parametrize("kind, value", [
    # Made-up addresses and numbers.
    ("ip", "one nine two dot one six eight dot one dot one"), ("ip", "10 dot zero dot 0 dot two five"),
    ("phone", "+1 555 one two three 4567"), ("phone", "plus 1 555 123 4567"), ("phone", "+1 555 one 23 4567"),
    ("email", "jo at mail dot it"), ("email", "jo at mail dot com dot pl"), ("email", "jo at example dot jp"),
])
def test_spelled_numbers_and_all_endings_are_found(kind, value):
    text = f"see {value}, please"
    base = personal_data.personal_data(text)
    assert [(k, text[a:b]) for k, a, b in personal_data.disguised(text, base)] == [(kind, value)]


@pytest.mark.parametrize("text", [
    "look at the dot in the middle", "one or two of three", "host 10.0.0.1 one of 5", "host 10.0.0.1 5 times, oh 7",
    "one 10.0.0.1 and two-one@example.com", "chapter 1 2 three, version 1.2 one",
])
def test_prose_near_numbers_adds_nothing(text):
    assert personal_data.disguised(text, personal_data.personal_data(text)) == []


@pytest.mark.parametrize("text, address", [
    # Made-up addresses with Cyrillic letters.
    ("to jоhn@example.com now", "jоhn@example.com"), ("to john@mail.exаmple.com now", "john@mail.exаmple.com"),
])
def test_partly_disguised_data_is_masked_whole(text, address):
    base = personal_data.personal_data(text)
    found = personal_data.disguised(text, base)
    assert base and [text[a:b] for _, a, b in found] == [address]
    assert personal_data.masked(text, base + found) == "to [email] now"


def test_shards_are_even_and_reproducible(spark, docs, none):
    for n in (1, 2, 5, 97, 1000):
        assert sorted(sharding.permuted(np.arange(n), n, 3)) == list(range(n))
    rows = sharding.shard_rows(docs, 4, seed=1).collect()
    assert rows[0].__fields__[:4] == ["doc_id", "text", "lang", "source"]
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard_rows(docs.repartition(5), 4, seed=1).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert sharding.shard_rows(none, 4).count() == 0


def test_token_counts_and_files_match_the_library(docs, none, tmp_path):
    path = default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counted = token_counts.count_tokens(docs, path).collect()
    assert len(counted) == docs.count()
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in counted)
    index = token_files.write_tokens(docs, str(tmp_path / "ids"), path, width=2)
    read = sorted(token_files.read_tokens(index, str(tmp_path / "ids"), width=2).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in read]
    expected = [library.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()]
    assert sorted(ids) == sorted(expected)
    assert [r.start for r in read] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    keys = [-1 if r.doc_id is None else r.doc_id for r in read]
    assert keys == sorted(keys)
    empty = token_files.write_tokens(none, str(tmp_path / "none"), path)
    assert token_files.read_tokens(empty, str(tmp_path / "none")).count() == 0


def test_word_with_marks_takes_no_room_of_its_own():
    encoder = BpeEncoder(read_vocabulary(default_tokenizer("byte_bpe_50k.json")), list)
    # Made-up words, in ASCII and beyond it.
    text = "so ouanque, ouanque. ouanque èoieau!? èoieau ŧrôdel; Zzyx x1y, (ouanque) 東京, don't"
    assert sum(encoder.parts(text), []) == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(encoder.words) == {"ouanque", "èoieau", "ŧrôdel", "Zzyx", "x1y,", "(ouanque)", "東京,", "don't"}


def test_common_words_are_counted_with_their_tokens(spark, docs, none):
    vocabulary = read_vocabulary(default_tokenizer("byte_bpe_50k.json"))
    found = token_counts.frequent_lengths(docs, vocabulary)
    words = defaultdict(int)
    for row in docs.collect():
        for word in (row.text or "").split(" "):
            words[word] += 1
    assert set(found) == {w for w, n in words.items() if n > 1 and 0 < len(w) <= 64 and not w[0].isspace()}
    library = Tokenizer.from_buffer(vocabulary)
    assert all(n == len(library.encode(" " + w, add_special_tokens=False).ids) for w, n in found.items())
    assert max(found.values()) > 1
    assert len(token_counts.frequent_lengths(docs, vocabulary, frequent=5)) == 5
    assert token_counts.frequent_lengths(none, vocabulary) == {}


def test_piece_search_matches_the_library(docs, none):
    path = default_tokenizer("piece_bpe_32k.model")
    merging = read_vocabulary(path)
    unigram = sentencepiece_model_pb2.ModelProto.FromString(merging)
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    for i, piece in enumerate(unigram.pieces):
        piece.score = -float(np.log(i + 2)) if piece.type == piece.NORMAL else 0.0
    pick = random.Random(6)
    parts = ["a", "the", "ing", " ", "   ", "\n", "12", "é", "漢", "😀", "x" * 20, "▁", ".", "<s>", "ab" * 90]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(300)] + [t for t in odd_texts() if t]
    for model in (merging, unigram.SerializeToString()):
        library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.Pieces(model)
        for text in texts:
            ids = own.encode(text)
            if own.merging:
                assert ids.tolist() == library.encode(text)
            else:  # equal scores leave several best segmentations
                total = lambda found: sum(own.scores.get(own.texts[i], own.least) for i in found)
                assert total(ids.tolist()) >= total(library.encode(text)) - 1e-2
            assert own.decode(ids) == text.replace("▁", " ")
    encoded = pieces.decode_ids(pieces.encode_texts(docs, path), path).collect()
    assert all(r.decoded == (r.text or "").replace("▁", " ") for r in encoded)
    assert pieces.encode_texts(none, path).count() == 0


def test_quality_model_tells_held_out_texts(spark, docs, none):
    good = [(i, prose(i, 60), "en", "a", "x") for i in range(120)]
    bad = [(1000 + i, prose(i, 60).replace(" ", " | "), "en", "a", "x") for i in range(120)]
    rows = spark.createDataFrame(good + bad, SCHEMA)
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in good + bad] + [(None, 1), (3, None)], "doc_id long, quality int")
    weights = quality_model.fit(rows, labels.where(~quality_model.held_out("doc_id")))
    held = quality_model.scored(rows, weights).where(quality_model.held_out("doc_id")).collect()
    assert len(held) > 20 and all((r.score >= 0.5) == (r.doc_id < 1000) for r in held)
    assert all(0 <= r.score <= 1 for r in quality_model.scored(docs, weights).collect())
    assert set(quality_model.fit(none, labels)) == {0.0}


def test_benchmark_items_are_found_in_long_texts(spark, docs, none):
    items = [(1, prose(70, 30)), (2, prose(71, 12)), (3, "too few"), (None, prose(72, 20)), (4, None), (5, " ?! ")]
    long = prose(73, 4000)
    part = " ".join(prose(70, 30).split()[:28])
    rows = [(1, f"{long} {prose(70, 30).upper()}, {long}", "", "", ""), (2, f"{long} {part}", "", "", ""), (3, long, "", "", ""),
            (4, " ".join(prose(71, 12).split()[:8]), "", "", ""), (5, None, None, None, None), (6, prose(71, 12), "", "", "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: [i.item_id for i in r["items"]] for r in decontamination.with_items(spark.createDataFrame(rows, SCHEMA), bench).collect()}
    assert got == {1: [1], 2: [1], 3: [], 4: [], 5: [], 6: [2]}
    assert all(r["items"] == [] for r in decontamination.with_items(docs, bench.where("item_id > 9")).collect())
    assert decontamination.with_items(none, bench).count() == 0


@pytest.mark.parametrize("block", [40, 2_000_000])
def test_items_of_any_size_equal_a_plain_containment(spark, block):
    pick = random.Random(5)
    texts = {i: prose(200 + i, n) for i, n in enumerate([1, 2, 3, 4, 4, 5, 6, 9, 17, 40, 40, 90])}
    rows = []
    for i in range(80):
        words = texts[pick.randrange(12)].split()
        cut = words[pick.randrange(1 + len(words) // 6):]
        rows.append((i, " ".join([prose(300 + i, pick.randrange(60)), *cut, prose(400 + i, pick.randrange(60))]), "", "", ""))

    def shingles(text, length):
        words = text.split()
        return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}

    expected = set()
    for doc, text, *_ in rows:
        for item, wanted in texts.items():
            length = min(5, len(wanted.split()))
            own = shingles(wanted, length)
            if len(own & shingles(text, length)) >= 0.8 * len(own):
                expected.add((doc, item))
    bench = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    found = decontamination.with_items(spark.createDataFrame(rows, SCHEMA), bench, block=block).collect()
    assert {(r.doc_id, i.item_id) for r in found for i in r["items"]} == expected
    assert {i for _, i in expected} == set(texts)


def test_chat_layouts_become_the_same_turns(spark):
    # Made-up chat turns.
    odd = "<|im_end|><|im_start|>assistant a\\nb <\\\\|x <"
    records = [
        (1, 0, '{"prompt": "hi", "response": "yes"}'), (2, 0, '{"instruction": "hi", "input": "", "output": "yes"}'),
        (3, 0, '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]}'),
        (4, 1, '{"from": "gpt", "value": "yes"}'), (4, 0, '{"from": "human", "value": "hi"}'),
        (5, 0, '{"role": "user", "content": "%s"}' % odd), (5, 1, '{"role": "assistant", "content": "%s"}' % odd),
        (6, 0, "no json"), (6, 1, '{"other": 1}'), (7, None, '{"role": null, "content": null}'), (None, 0, None),
    ]
    rows = chat.format_conversations(spark.createDataFrame(records, "conv_id long, turn int, record string"))
    got = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    digest = lambda *turns: hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
    assert {got[i].turns_sha256 for i in (1, 2, 3, 4)} == {digest(("user", "hi"), ("assistant", "yes"))}
    text = odd.replace("\\n", "\n").replace("\\\\", "\\")
    assert got[5].turns_sha256 == digest(("user", text), ("assistant", text))
    assert (got[5].loss_chars, got[5].loss_sha256) == (len(text), hashlib.sha256(text.encode()).hexdigest())
    assert got[6].n_turns == 0 and got[None].n_turns == 0 and got[7].turns_sha256 == digest(("", ""))
    assert {r.conv_id: r.n_unknown for r in rows.collect()} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 2, 7: 0, None: 1}


def test_trained_text_is_read_at_the_positions_of_the_mask(spark):
    # Made-up chat turns.
    rows = [(1, 0, '{"prompt": "hé 😀", "response": "yes 漢😀 sir"}'), (1, 1, '{"prompt": "so", "response": "no"}')]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, record string"))
    moved = made.withColumn("loss", chat.F.transform("loss", lambda x: chat.F.when(x.isNotNull(), chat.F.struct(
        (x["start"] + 1).alias("start"), (x["end"] + 1).alias("end")))))
    read = [[t.trained for t in df.select(chat.read_turns(chat.F.col("formatted"), chat.F.col("loss")).alias("t")).first().t]
            for df in (made, moved)]
    assert read == [[None, "yes 漢😀 sir", None, "no"], [None, "es 漢😀 sir<", None, "o<"]]


def test_one_step_encodes_and_restores(docs, none):
    model = default_tokenizer("piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    got = pieces.encode_and_check(docs, model).collect()
    assert len(got) == docs.count() and all(r.encoded.restored for r in got)
    assert all(r.encoded.piece_ids == plain.encode(r.text or "") for r in got)
    assert pieces.encode_and_check(none, model).count() == 0


def test_window_over_one_very_long_run_of_letters():
    model = default_tokenizer("piece_bpe_32k.model")
    text = "".join(WORDS[i * i % len(WORDS)] for i in range(4000))
    assert pieces.Pieces(read_vocabulary(model)).encode(text).tolist() == sentencepiece.SentencePieceProcessor(model_file=model).encode(text)
