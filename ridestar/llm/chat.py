"""Chat records of different layouts as one training format.

Chat data comes as prompts with responses, instructions with outputs, or lists
of messages under many names. The paths of a record's nested fields, hashed,
tell its layout; each known layout says where in the record its turns are.
Turns are then joined by conversation into marked text with a loss mask.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """Where the turns of a record are.

    ``example`` is a record with all fields of the layout. ``turns`` lists the
    single texts in order, each with its role: a name, or the path of one if it
    starts with ``$``. For records with a list, ``items`` is its path and
    ``turns`` has one entry with paths inside an element. A text under an
    ``optional`` path that is null or empty gives no turn.
    """

    example: str
    turns: tuple[tuple[str, str], ...]
    items: str | None = None
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout('{"role": "", "content": ""}', (("$.role", "$.content"),)),
    Layout('{"from": "", "value": ""}', (("$.from", "$.value"),)),
    Layout('{"author": {"role": ""}, "content": {"parts": [""]}}', (("$.author.role", "$.content.parts[0]"),)),
    Layout('{"prompt": "", "response": ""}', (("user", "$.prompt"), ("assistant", "$.response"))),
    Layout('{"instruction": "", "input": "", "output": ""}',
           (("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")), optional=("$.input",)),
    Layout('{"messages": [{"role": "", "content": ""}]}', (("$.role", "$.content"),), items="$.messages"),
    Layout('{"conversations": [{"from": "", "value": ""}]}', (("$.from", "$.value"),), items="$.conversations"),
)
#: Names that sources use for the roles user and assistant.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


def layout_hash(record: Column) -> Column:
    """Hash of all nested field paths of a parsed record; values and their types don't matter."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\([0-9, ]+\))?(?=[,>])", "")
    return F.xxhash64(F.regexp_replace(paths, r"ARRAY<[A-Z_]+(\([0-9, ]+\))?>", "ARRAY"))


def _turns(record: Column, layout: Layout) -> Column:
    def read(source: Column, path: str) -> Column:
        return F.try_variant_get(source, path, "string") if path.startswith("$") else F.lit(path)

    if layout.items:
        (role, text), = layout.turns
        return F.transform(F.try_variant_get(record, layout.items, "array<variant>"),
                           lambda item: F.struct(read(item, role).alias("role"), read(item, text).alias("text")))
    pairs = F.array(*[F.struct(read(record, r).alias("role"), read(record, t).alias("text")) for r, t in layout.turns])
    if not layout.optional:
        return pairs
    keep = F.array(*[F.lit(t not in layout.optional) for _, t in layout.turns])
    return F.filter(pairs, lambda turn, i: F.get(keep, i) | (F.coalesce(turn["text"], F.lit("")) != ""))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns ``(role, text)`` of a JSON record; null if it isn't JSON or its layout is unknown.

    Other names of the user and assistant roles become these; a missing role or
    text is empty.
    """
    parsed = F.try_parse_json(record)
    seen = layout_hash(parsed)
    cases = [(layout_hash(F.parse_json(F.lit(x.example))), _turns(parsed, x).cast(TURNS)) for x in layouts]
    found = reduce(lambda rest, case: F.when(seen == case[0], case[1]).otherwise(rest), reversed(cases), F.lit(None).cast(TURNS))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.transform(found, lambda t: F.struct(
        F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))


def escaped(text: Column) -> Column:
    """A text in which ``<|`` doesn't occur: one more backslash stands between the two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    """A role on one line, without control strings."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(records: DataFrame, id_col: str = "conv_id", order_col: str = "turn",
                         record_col: str = "record") -> DataFrame:
    """One row per conversation: ``(conv_id, formatted, loss, n_unknown)``.

    ``records`` has one or more JSON records per conversation, which
    ``order_col`` puts in order; equal or null positions are ordered by role and
    text, and repeated rows stay. Rows with a null id form one conversation.
    ``formatted`` marks each turn as ``<|im_start|>role``, a line feed, the text
    and ``<|im_end|>``; such strings inside texts are escaped. ``loss`` has an
    entry for each turn: the positions in ``formatted``, in characters from 0,
    where an assistant's text starts and ends, null for other roles.
    ``n_unknown`` counts records without a known layout; they add no turn.
    Other columns are ignored.
    """
    turns = records.select(
        F.col(id_col).alias("conv_id"), F.col(order_col).alias("place"),
        F.posexplode_outer(canonical_turns(F.col(record_col))).alias("within", "turn"))
    head = F.concat(F.lit(START), escaped_role(F.col("turn.role")), F.lit("\n"))
    marked = turns.select(
        "conv_id", "place", "within", "turn", head.alias("head"), escaped(F.col("turn.text")).alias("body"),
    ).withColumn("size", F.coalesce(F.length("head") + F.length("body") + len(END) + 1, F.lit(0)))
    before = Window.partitionBy("conv_id").orderBy("place", "within", "turn.role", "turn.text").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.col("begin") + F.length("head")
    placed = marked.withColumn("begin", F.coalesce(F.sum("size").over(before), F.lit(0))).select(
        "conv_id", F.col("turn").isNull().alias("unknown"), F.when(F.col("turn").isNotNull(), F.struct(
            "begin", F.concat("head", "body", F.lit(END + "\n")).alias("marked"),
            F.when(F.col("turn.role") == "assistant",
                   F.struct(start.alias("start"), (start + F.length("body")).alias("end"))).alias("loss"))).alias("part"))
    # The window has brought each conversation together already; this adds no shuffle.
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.count_if("unknown").alias("n_unknown"))
    return whole.select("conv_id", F.array_join("parts.marked", "").alias("formatted"),
                        F.col("parts.loss").alias("loss"), "n_unknown")


def read_turns(formatted: Column, loss: Column) -> Column:
    """Turns ``(role, text, trained)`` of a formatted conversation.

    ``trained`` is the text between the positions of the turn's entry in
    ``loss``, null without one.
    """
    marked = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part, i: i > 0)
    tail = len(END) + 1

    def turn(part: Column, span: Column, wide: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        cut = F.substr(wide, (4 * span["start"] + 1).cast("int"), (4 * (span["end"] - span["start"])).cast("int"))
        return F.struct(
            unescaped_role(role).alias("role"),
            unescaped(F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - tail)).alias("text"),
            unescaped(F.decode(cut, "UTF-32")).alias("trained"))

    # Four bytes for each character: any position is reached without counting from the start.
    return F.get(F.transform(F.array(F.encode(formatted, "UTF-32")), lambda wide: F.zip_with(
        marked, loss, lambda part, span: turn(part, span, wide))), 0)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: counts and SHA-256 sums.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` the texts under the loss mask one after another.
    """
    read = conversations.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                                read_turns(F.col("formatted"), F.col("loss")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    texts = read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(lines, "").alias("lines"),
                        F.array_join("turns.trained", "").alias("trained"), "formatted_chars")
    return texts.select(
        "conv_id", "n_turns", F.sha2("lines", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
