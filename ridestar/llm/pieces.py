"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks over a text once. For every position it keeps the piece that
ends the best segmentation up to there, and only for as many positions as the
longest piece has characters: no later piece can start further back. When the
segmentations of all kept positions pass through one boundary, everything
before it is settled and handed on, so memory doesn't grow with the text.

What is best depends on the vocabulary. With piece probabilities (a unigram
model) it is the highest sum of scores. With merge priorities (a BPE model) it
is the segmentation that merging gives; a piece may follow another only if
merging the two pieces' characters leaves them as they are, and exactly one
piece at each position passes that test.
"""

from __future__ import annotations

import gc
import math
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ridestar.llm.bpe import LONGEST, default_tokenizer, read_vocabulary
from ridestar.llm.tables import read_table

SPACE = "▁"
#: Memory for words that a worker has seen, and pairs of pieces whose test it remembers, about as large.
REMEMBERED_BYTES, REMEMBERED = 160_000_000, 1_000_000
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]")
# Spaces with what follows them, and the same with Latin letters apart from everything else.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LATIN_CHUNK = re.compile(f"{SPACE}*{LATIN.pattern}+|{SPACE}*[^{SPACE}{LATIN.pattern[1:-1]}]+|{SPACE}+")


class Pieces:
    """A SentencePiece vocabulary that encodes and decodes texts.

    Supported are models that leave texts unnormalised and put a space before
    the first word; characters without a piece become pieces of their bytes,
    or the unknown piece if the vocabulary has none for bytes.
    """

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer, normal = spec.trainer_spec, spec.normalizer_spec
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
            raise ValueError("the model changes texts before it encodes them")
        if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
            raise ValueError("the model is neither a unigram nor a BPE model")
        kinds = spec.SentencePiece
        self.merging = trainer.model_type == trainer.BPE
        self.texts = [p.piece for p in spec.pieces]
        self.kinds = [p.type for p in spec.pieces]
        usual = [(i, p) for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL]
        self.ids = {p.piece: i for i, p in usual}
        self.scores = {p.piece: p.score for _, p in usual}
        self.unknown = self.kinds.index(kinds.UNKNOWN)
        self.byte_ids = [i for i, k in enumerate(self.kinds) if k == kinds.BYTE]
        self.strings = [bytes([int(p[3:5], 16)]) if k == kinds.BYTE else p.encode() for p, k in zip(self.texts, self.kinds)]
        self.longest = max(map(len, self.ids), default=1)
        self.least = min(self.scores.values(), default=0.0) - 10
        # No piece joins other neighbours than these, so what stands on either side of them is encoded alone.
        self.joined = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.by_word = not any(pair[1] == SPACE != pair[0] for pair in self.joined)
        latin_alone = not any(bool(LATIN.match(a)) != bool(LATIN.match(b)) for a, b in self.joined if SPACE not in (a, b))
        self.chunk = LATIN_CHUNK if latin_alone else CHUNK
        # Longest piece that ends in three characters; others have two at most.
        self.reach: dict[str, int] = {}
        for p in self.ids:
            self.reach[p[-3:]] = max(len(p), self.reach.get(p[-3:], 2))
        # For each piece, whether it may follow another, as far as known.
        self.follows: dict[str, dict[str, bool]] = {p: {} for p in self.ids}
        self.tested = 0
        self.words: dict[str, bytes] = {}
        self.held = 0  # bytes of memory that words takes

    @cached_property
    def halves(self) -> dict[str, tuple[str, str] | None]:
        """For each longer piece, the two parts that merging makes it of."""
        return {p: self.last_merge(p) for p in self.ids if len(p) > 1}

    @cached_property
    def falling(self) -> set[str]:
        """Pieces made by merges of falling scores."""
        found = {p for p in self.ids if len(p) == 1}
        for p in sorted(self.halves, key=len):
            if all(h in found and (len(h) == 1 or self.scores[p] < self.scores[h]) for h in self.halves[p] or ("",)):
                found.add(p)
        return found

    def merges(self, text: str) -> Iterator[list[str]]:
        """Parts of a short text as neighbours are merged by priority, leftmost first; at the end, its pieces."""
        parts = list(text)
        yield parts
        while pairs := [(-self.scores[p], i) for i, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in self.scores]:
            i = min(pairs)[1]
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2:]]
            yield parts

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging makes a piece of; none if it never makes the piece."""
        states = list(self.merges(piece))
        return tuple(states[-2]) if states[-1] == [piece] else None

    def may_follow(self, last: str, piece: str) -> bool:
        """Whether merging keeps both pieces; for an empty ``last``, whether it makes ``piece`` at all."""
        self.tested += 1
        if self.tested % REMEMBERED == 0:
            for known in self.follows.values():
                known.clear()
        if not last:
            kept = len(piece) == 1 or self.halves[piece] is not None
        elif piece in self.falling and (last in self.falling or last not in self.ids):
            kept = not self._meet(last, piece)
        else:
            *_, parts = self.merges(last + piece)
            kept = parts == [last, piece]
        self.follows[piece][last] = kept
        return kept

    def _meet(self, left: str, right: str) -> bool:
        """Whether merging joins parts of two neighbouring pieces before both are whole.

        The merges that made the pieces are undone, latest first. At each step
        the parts at the boundary would have joined if their union scores above
        the merges that took either of them; of equal merges the left one is first.
        """
        scores, halves = self.scores, self.halves
        took_left = took_right = -math.inf
        while True:
            joint = scores.get(left + right)
            if joint is not None and joint > took_left and joint >= took_right:
                return True
            if len(left) == len(right) == 1:
                return False
            if len(right) == 1 or len(left) > 1 and scores[left] < scores[right]:
                took_left, left = scores[left], halves[left][1]
            else:
                took_right, right = scores[right], halves[right][0]

    def search(self, text: str) -> Iterator[str]:
        """Pieces of the best segmentation, each as soon as it is settled."""
        start, totals, lasts = 0, [0.0], [""]  # total and last piece of the text up to start + i
        extend = self._extend_merged if self.merging else self._extend_scored
        while (at := start + len(lasts)) <= len(text):
            stop = min(len(text), at + 3 * self.longest)
            extend(text, start, range(at, stop + 1), totals, lasts)
            settled = self._settled(lasts) if stop < len(text) else len(lasts) - 1
            yield from self._path(lasts, settled)
            del totals[:settled], lasts[:settled]
            start += settled

    def _extend_scored(self, text: str, start: int, ends: range, totals: list[float], lasts: list[str]) -> None:
        for end in ends:
            best = None
            for begin in range(max(start, end - self.reach.get(text[max(0, end - 3):end], 2)), end):
                piece = text[begin:end]
                if piece in self.scores or end - begin == 1:
                    total = totals[begin - start] + self.scores.get(piece, self.least)
                    if best is None or total > best[0]:
                        best = total, piece
            totals.append(best[0])
            lasts.append(best[1])

    def _extend_merged(self, text: str, start: int, ends: range, totals: list[float], lasts: list[str]) -> None:
        follows, reach = self.follows, self.reach
        for end in ends:
            begin = end - reach.get(text[end - 3:end] if end > 2 else text[:end], 2)
            if begin < start:
                begin = start
            while begin < end:
                piece = text[begin:end]
                if piece in follows:
                    last = lasts[begin - start]
                    kept = follows[piece].get(last)
                    if kept or kept is None and self.may_follow(last, piece):
                        break
                begin += 1
            else:
                if piece in follows:
                    raise ValueError("the vocabulary's merges don't give every prefix a segmentation")
            lasts.append(piece)

    @staticmethod
    def _path(lasts: list[str], at: int) -> list[str]:
        path = []
        while at > 0:
            path.append(lasts[at])
            at -= len(lasts[at])
        return path[::-1]

    def _settled(self, lasts: list[str]) -> int:
        """The last boundary that all segmentations share which can still grow."""
        live = set(range(len(lasts) - self.longest, len(lasts)))
        while len(live) > 1:
            at = max(live)
            live.remove(at)
            live.add(at - len(lasts[at]))
        return live.pop()

    def piece_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]

    def _ids(self, text: str) -> bytes:
        return np.array([i for piece in self.search(text) for i in self.piece_ids(piece)], "<i4").tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word, put together from runs of characters that pieces can join."""
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        runs = [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]
        return b"".join([self._known(run, self._ids) for run in runs])

    def _known(self, text: str, encode: Callable[[str], bytes]) -> bytes:
        ids = self.words.get(text)
        if ids is None:
            ids = encode(text)
            if len(text) <= LONGEST:
                self.words[text] = ids
                self.held += 200 + 2 * len(text) + len(ids)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for a null or empty one."""
        if not text:
            return np.empty(0, np.int32)
        if self.held > REMEMBERED_BYTES:
            self.words.clear()
            self.held = 0
        text = SPACE + text.replace(" ", SPACE)
        words = self.chunk.findall(text) if self.by_word else [text]
        known = self.words.get
        return np.frombuffer(b"".join([known(w) or self._known(w, self._word) for w in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that gives these ids; other pieces' ids are passed over."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode(errors="replace").replace(SPACE, " ")[1:]


@lru_cache(maxsize=1)
def worker_pieces(model: bytes) -> Pieces:
    """A vocabulary that a worker process keeps from task to task, with the words it has seen."""
    pieces = Pieces(model)
    gc.freeze()  # its tables stay, so garbage collections needn't search them
    return pieces


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text", name: str = "piece_ids") -> DataFrame:
    """The same rows with the piece ids of ``text_col`` as an array of integers.

    Null and empty texts give an empty array. Other columns stay as they are;
    one called ``name`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = worker_pieces(model.value)
        for texts in batches:
            ids = [pieces.encode(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return docs.withColumn(name, encoded(F.col(text_col)))


def decode_ids(rows: DataFrame, model_path: str, ids_col: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """The same rows with the text that the ids in ``ids_col`` stand for; empty for null or no ids."""
    model = rows.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = worker_pieces(model.value)
        for arrays in batches:
            yield pa.array([pieces.decode(a.values.to_numpy()) if a.is_valid else "" for a in arrays], pa.string())

    return rows.withColumn(name, decoded(F.col(ids_col)))


def encode_and_check(docs: DataFrame, model_path: str, text_col: str = "text", name: str = "encoded") -> DataFrame:
    """The same rows with a structure ``name``: ``piece_ids``, and ``restored``, whether decoding them gives the text again.

    One worker does both, so the vocabulary is held once. The text comes back
    but for the character U+2581, which stands for a space in every vocabulary
    of this kind. Null texts count as empty. A column called ``name`` is
    replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    kind = pa.struct([("piece_ids", pa.list_(pa.int32())), ("restored", pa.bool_())])

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = worker_pieces(model.value)
        for texts in batches:
            plain = [t or "" for t in texts.to_pylist()]
            ids = [pieces.encode(t) for t in plain]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.StructArray.from_arrays([
                pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids])),
                pa.array([pieces.decode(i) == t.replace(SPACE, " ") for i, t in zip(ids, plain)], pa.bool_())], fields=list(kind))

    return docs.withColumn(name, encoded(F.col(text_col)))


def piece_table(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    rows = encode_and_check(docs, model_path or default_tokenizer("piece_bpe_32k.model"))
    return rows.select("doc_id", F.size("encoded.piece_ids").cast("long").alias("n_pieces"), "encoded.piece_ids", "encoded.restored")
