"""Finds passwords, access keys and tokens in texts, scanning every distinct text once.

Texts are addressed by their content. A ledger keeps, for each text ever seen
under any name, which rule versions have read it and what they found. A new
run scans only the pairs of text and rule version that are missing, and joins
the ledger back to every document that holds the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.lineage import materialize


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count when ``group`` has ``least`` characters; change ``version`` with either."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    # A match starts where its run of characters starts, so the length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def blob(text_col: str = "text") -> Column:
    """The address of a text; null and empty texts share one."""
    return F.sha2(_text(text_col), 256)


def _matches(number: int, rule: Rule, due: Column) -> Column:
    """All matches with the length of the text before each, since the match before it."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    rows = F.transform(
        F.filter(parts, lambda x: x["match"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), F.lit(rule.key).alias("key"), i.alias("turn"),
            F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"),
            (F.length(x["value"]) >= rule.least).alias("counts"),
        ),
    )
    return F.when(due & text.rlike(rule.pattern), rows)


def scan(
    docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, text_col: str = "text"
) -> DataFrame:
    """New ledger rows: what ``rules`` find in texts that ``ledger`` doesn't have them for.

    Each row has the ``blob``, the rule versions now ``scanned``, and what
    they ``found``: kind, start and end (exclusive) in code points. Append the
    rows to the ledger. Nothing is scanned twice, however many documents hold
    a text; a run without news gives no rows.
    """
    due = F.array(*[F.lit(rule.key) for rule in rules])
    blobs = docs.select(blob(text_col).alias("blob"), _text(text_col).alias("text"))
    if ledger is None:
        blobs = blobs.withColumn("due", due)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("seen"))
        missing = F.array_except(due, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").withColumn("due", missing).filter(F.size("due") > 0).drop("seen")
    found = [_matches(number, rule, F.array_contains("due", rule.key)) for number, rule in enumerate(rules)]
    matches = blobs.dropDuplicates(["blob"]).select("blob", "due", F.explode_outer(F.flatten(F.array_compact(F.array(*found)))).alias("m"))
    so_far = Window.partitionBy("blob", "m.rule").orderBy("m.turn")
    placed = matches.withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far).cast("int"))
    span = F.struct(
        (F.col("end") - F.col("m.size")).alias("start"), F.col("m.rule").alias("rule"), "end",
        F.col("m.kind").alias("kind"), F.col("m.key").alias("key"),
    )
    return placed.groupBy("blob").agg(
        F.first("due").alias("scanned"), F.sort_array(F.collect_list(F.when(F.col("m.counts"), span))).alias("found")
    )


def find(
    docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text"
) -> DataFrame:
    """All columns of ``docs`` plus ``secrets``: what the ledger has for each text, by start.

    Every document gets its row back, also those with equal texts or without
    text. ``secrets`` replaces a column of that name.
    """
    keys = [rule.key for rule in rules]
    known = ledger.groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("found"))
    current = F.sort_array(F.array_distinct(F.filter("found", lambda x: x["key"].isin(keys))))
    named = docs.drop("secrets").withColumn("secrets", blob(text_col))
    joined = named.join(known.select(F.col("blob").alias("secrets"), current.alias("_found")), "secrets", "left")
    return joined.drop("secrets").withColumnRenamed("_found", "secrets")


def redact(found: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of each of ``secrets`` (one for those that overlap) and drop that column."""
    empty = F.array().cast("array<struct<start: int, end: int>>")

    def merge(spans: Column, x: Column) -> Column:
        last = F.element_at(spans, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return F.when(
            (F.size(spans) > 0) & (x["start"] < F.try_element_at(spans, F.lit(-1))["end"]),
            F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer)),
        ).otherwise(F.concat(spans, F.array(F.struct(x["start"].alias("start"), x["end"].alias("end")))))

    text = F.col(text_col)
    spans = F.aggregate("secrets", empty, merge)
    begins = F.concat(F.array(F.lit(0)), F.transform("_spans", lambda x: x["end"]))
    ends = F.concat(F.transform("_spans", lambda x: x["start"]), F.array(F.length(text)))
    kept = F.zip_with(begins, ends, lambda a, b: F.substring(text, a + 1, b - a))
    some = F.size("secrets") > 0
    return (
        found.withColumn("_spans", F.when(some, spans))
        .withColumn(text_col, F.when(some, F.array_join(kept, mark)).otherwise(text))
        .drop("_spans", "secrets")
    )


def scan_once(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``find`` over a ledger made for these documents alone."""
    return find(docs, materialize(scan(docs, text_col=text_col), "secret-ledger"), text_col=text_col)
