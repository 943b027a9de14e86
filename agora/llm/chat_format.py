"""Brings chats of many layouts into one list of turns and one training text.

Data sets store chats as messages, as prompt and answer, or as an instruction
with input. The nested field names of a record tell which: their hash, the
fingerprint, selects a mapping that says where roles and texts lie. New
layouts need a new entry in ``LAYOUTS``, no code.

The text marks turns with ``<turn>role``, a line feed, the turn's text, a line
feed and ``</turn>``. Marks inside texts get a backslash, which reading takes
away again, so any text survives the way there and back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
LEARNT_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """``fields``: nested field names, sorted. Turns lie in a list, or each in fields of its own."""

    fields: str
    turns: str | None = None
    role: str = "role"
    text: str = "text"
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = (
    Layout("turns[role,text]", "turns"),
    Layout("messages[content,role]", "messages", text="content"),
    Layout("conversations[from,value]", "conversations", "from", "value"),
    Layout("completion,prompt", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt,response", parts=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("instruction,output", parts=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("input,instruction,output", parts=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_names(record: Column) -> Column:
    """The nested field names of a VARIANT record, such as ``messages[content,role]``; types don't count."""
    schema = F.schema_of_variant(record)
    for pattern, plain in (
        (r"OBJECT<((?:[^<>]|<[^<>]*>|<[^<>]*<[^<>]*>[^<>]*>)*)>$", "$1"),
        (r": ARRAY<OBJECT<([^<>]*)>>", "[$1]"),
        (r": [A-Z][A-Z0-9_]*(?:\([0-9, ]*\))?(?=[,\]>]|$)", ""),
        (", ", ","),
    ):
        schema = F.regexp_replace(schema, pattern, plain)
    return schema


def fingerprint(record: Column) -> Column:
    return F.xxhash64(field_names(record))


def _turns(record: Column, layout: Layout) -> Column:
    def get(path: str, kind: str) -> Column:
        return F.variant_get(record, f"$.{path}", kind)

    if layout.turns:
        kind = f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>"
        return F.transform(
            get(layout.turns, kind),
            lambda x: F.struct(x[layout.role].alias("role"), F.coalesce(x[layout.text], F.lit("")).alias("text")),
        )
    return F.array(*[
        F.struct(
            F.lit(role).alias("role"),
            F.concat_ws("\n\n", *[F.nullif(get(path, "string"), F.lit("")) for path in paths]).alias("text"),
        )
        for role, paths in layout.parts
    ])


def canonical(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``turns`` (role and text), picked by the record's fingerprint.

    A null text counts as empty, a null role stays null. Records of an unknown
    layout keep their row with null turns, so that they can be counted and
    their ``field_names`` looked up.
    """
    record, turns = F.col(record_col), F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        matches = F.col("_fingerprint") == F.xxhash64(F.lit(layout.fields))
        turns = F.when(matches, _turns(record, layout)).otherwise(turns)
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    renamed = F.transform(
        turns, lambda x: F.struct(F.coalesce(known[x["role"]], x["role"]).alias("role"), x["text"].alias("text"))
    )
    return records.withColumn("_fingerprint", fingerprint(record)).withColumn("turns", renamed).drop("_fingerprint")


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*</?turn>)", r"\\$1")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*</?turn>)", "$1")


def render(chats: DataFrame) -> DataFrame:
    """Add ``formatted``, the training text of ``turns``, and ``loss``: the places of assistant texts in it.

    Places count code points, the end exclusive. Null turns give a null text.
    """
    opened = F.transform("turns", lambda x: F.concat(F.lit("<turn>"), F.url_encode(F.coalesce(x["role"], F.lit(""))),
                                                     F.lit("\n")))
    bodies = F.transform("turns", lambda x: _escaped(x["text"]))
    pieces = F.zip_with("_opened", "_bodies", lambda a, b: F.concat(a, b, F.lit("\n</turn>\n")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("loss"))
    sizes = F.zip_with(
        F.zip_with("_opened", "_bodies", lambda a, b: F.struct(F.length(a).alias("open"), F.length(b).alias("body"))),
        "turns",
        lambda size, turn: F.struct(size["open"].alias("open"), size["body"].alias("body"),
                                    (turn["role"] == LEARNT_ROLE).alias("learnt")),
    )

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["open"]
        span = F.struct(begin.alias("start"), (begin + x["body"]).alias("end"))
        return F.struct(
            (begin + x["body"] + len("\n</turn>\n")).alias("at"),
            F.when(x["learnt"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"),
        )

    return (
        chats.withColumns({"_opened": opened, "_bodies": bodies})
        .withColumns({"formatted": F.array_join(pieces, ""), "loss": F.aggregate(sizes, start, step)["loss"]})
        .drop("_opened", "_bodies")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a training text: the inverse of ``render``. A null role comes back empty."""
    pieces = F.filter(F.split(formatted, "\n</turn>\n", -1), lambda x: x.startswith("<turn>"))
    return F.transform(
        pieces,
        lambda x: F.struct(
            F.url_decode(F.substring_index(F.substr(x, F.lit(len("<turn>") + 1)), "\n", 1)).alias("role"),
            _plain(F.substr(x, F.locate("\n", x) + 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda x: _plain(F.substr(formatted, x["start"] + 1, x["end"] - x["start"])))


def records_of_rows(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One record per chat from a table with a row per turn, in the order of ``turn``.

    Equal turn numbers order by role and text; repeated rows stay; null turn
    numbers come first. A record must be whole, so a chat's rows meet in one
    place, as its text does later.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(id_col).agg(turns.alias("_t")).select(
        id_col,
        F.to_variant_object(F.struct(
            F.transform("_t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns")
        )).alias("record"),
    )
