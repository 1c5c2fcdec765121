"""Personal data in texts, also in disguise, with positions in the original.

E-mail addresses, IP addresses, card and phone numbers are found in the text as
it is, and again in a plain form of it: transducers replace look-alike
characters, spelled digits and written-out at and dot signs, and record which
part of the original each replacement stands for. What is found there is mapped
back, so all spans are in characters of the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether a number's last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    last = 0
    for m in DOMAIN.finditer(text):
        at = m.start()
        start = at
        while start > last and LOCAL.match(text[start - 1]):
            start -= 1
        if start < at:
            last = m.end()
            yield "email", start, last


def personal_data(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` in plain text, by kind, then by start."""
    found = list(emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGITS.findall(m[0])) <= 15]


# Cyrillic and Greek letters that look like Latin ones, each above the one it stands for.
LOOK_ALIKES = str.maketrans("авекмнорстухіјѕԁԛԝАВЕКМНОРСТУХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                            "abekmhopctyxijsdqwABEKMHOPCTYXIJSaopvikABEZHIKMNOPTYX")
# Full-width forms, mathematical letters and digits, and other characters whose compatibility form is one ASCII character.
LOOK_ALIKES |= {c: plain for first, last in ((0xFF01, 0xFF5E), (0x1D400, 0x1D7FF), (0x2460, 0x2473), (0x2080, 0x2089))
                for c in range(first, last + 1) if len(plain := unicodedata.normalize("NFKC", chr(c))) == 1 and plain.isascii()}
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
SPELLED_DIGIT = rf"(?:{'|'.join(SPELLED)})"
# A digit by itself, not one of a number with dots.
DIGIT = rf"(?:{SPELLED_DIGIT}|(?<![.\d])[0-9](?!\.?\d))"
BRACKETS = r"\s?[\[({{<]\s?{}\s?[\])}}>]\s?"
AT, DOT = BRACKETS.format("(?:at|@)"), BRACKETS.format(r"(?:dot|\.)")
LABEL = "[a-z0-9-]+"
# Ends of addresses that tell "name at host dot com" from plain prose: common ones, then those of countries.
ENDS = """com org net edu gov mil int info biz name pro aero asia cat coop jobs mobi museum post tel travel arpa
academy agency ai app art blog center cloud club company design dev digital email expert finance fun games global group
guru health host icu life link live ltd media network news one online page photos shop site solutions space store studio
systems team tech today tools top vip website wiki work world xyz zone
ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz ca cc cd cf cg
ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi
gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky
kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl
no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn so sr
ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za
zm zw"""
END = rf"(?:{'|'.join(sorted(set(ENDS.split())))}|xn--[a-z0-9-]+)"
# "Look at the dot in the middle" has no address, although .in is an end.
PROSE = r"(?:the|a|an|this|that|each|every|any|another|my|your|his|her|its|our|their) dot (?!(?:com|org|net)\b)"
DISGUISE = re.compile(
    rf"(?P<none>[\xad​-‍⁠﻿])|(?P<at>{AT}|(?<=[a-z0-9]) at (?!{PROSE})(?={LABEL}(?:(?: dot |{DOT}){LABEL})*(?: dot |{DOT}){END}\b))"
    rf"|(?P<dot>{DOT}|(?<=[a-z0-9]) dot (?={LABEL}))|(?P<plus>\bplus )(?={SPELLED_DIGIT}\b|[0-9])"
    rf"|(?P<digits>\b{DIGIT}(?:[ -]{DIGIT}){{3,}}\b|\b(?:{DIGIT}[ -]){{0,2}}{SPELLED_DIGIT}(?:[ -]{DIGIT}){{0,2}}\b)", re.IGNORECASE)
#: Texts without any of these are in plain form already.
HINT = re.compile(rf"[^\x00-\xac\xae-ɏ]|\xad|dot|[\[({{<]\s?[.@a]|\bplus [0-9]|\b{SPELLED_DIGIT}[ .-](?:{SPELLED_DIGIT}\b|[0-9])"
                  rf"|[0-9][ .-]{SPELLED_DIGIT}\b", re.IGNORECASE)
SIGNS = {"none": "", "at": "@", "dot": ".", "plus": "+"}


def plain_form(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """A text without disguises, and a function that maps its spans to the original."""
    text = text.translate(LOOK_ALIKES)  # one character for one
    parts: list[tuple[str, int, int]] = []
    done = 0
    for m in DISGUISE.finditer(text):
        sign = SIGNS.get(m.lastgroup)
        if sign is None:
            sign = "".join(SPELLED.get(d.lower(), d) for d in re.split("[ -]", m[0]))
        parts += [(text[done:m.start()], done, m.start()), (sign, *m.span())]
        done = m.end()
    parts.append((text[done:], done, len(text)))
    starts = [0, *accumulate(len(p) for p, _, _ in parts)]

    def original(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        # Every second part is a replacement, which stands for its original as a whole.
        return (parts[first][1] + (0 if first % 2 else start - starts[first]),
                parts[last][2] if last % 2 else parts[last][1] + end - starts[last])

    return "".join(p for p, _, _ in parts), original


def disguised(text: str, plain: list[Span]) -> list[Span]:
    """Spans that only the plain form shows in full; none lies inside a span in ``plain``."""
    if not HINT.search(text):
        return []
    clear, original = plain_form(text)
    if clear == text:
        return []
    taken = sorted((a, b) for _, a, b in plain)
    starts = [a for a, _ in taken]
    longest = [0, *accumulate((b for _, b in taken), max)]
    found = []
    for kind, start, end in personal_data(clear):
        a, b = original(start, end)
        if longest[bisect_right(starts, a)] < b:
            found.append((kind, a, b))
    return found


def as_text(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas, by kind and start."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, text_col: str = "text", name: str = "found") -> DataFrame:
    """The same rows with the personal data in ``text_col`` as a structure ``name``.

    Its fields are ``plain`` and ``spans``, the spans found in the text as it is
    and all spans, and ``masked``, the text with all spans replaced. A null text
    counts as empty. Other columns stay; one called ``name`` is replaced.
    """

    @F.pandas_udf("plain string, spans string, masked string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                plain = personal_data(text or "")
                spans = plain + disguised(text or "", plain)
                rows.append((as_text(plain), as_text(spans), masked(text or "", spans) if spans else text or ""))
            yield pd.DataFrame(rows, columns=["plain", "spans", "masked"], dtype="str")

    return docs.withColumn(name, found(F.col(text_col)))


def personal_data_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document.

    The numbers per kind and the checksum are of what stands in the text openly;
    ``spans`` also has what was found in disguise.
    """
    found = find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    numbers = [F.regexp_count("found.plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *numbers, F.sha2("found.plain", 256).alias("base_sha256"), F.col("found.spans").alias("spans"))
