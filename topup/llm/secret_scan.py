"""Finding credentials in every version of every document, scanning each text once.

A text is known by its digest. The ledger holds what each version of each rule found in
each text; a scan looks only at pairs of text and rule version that the ledger lacks, and
findings are joined back to all documents that hold the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the group that needs a least length to count."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# In the order in which findings at one place are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", "AKIA[A-Z0-9]+", group=0, least=20),
    # Shorter runs can be left out here, as no match can begin inside another run.
    Rule("hex", "(?<![0-9a-f])[0-9a-f]{24,}", group=0, least=24),
)

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
LEDGER = f"blob string, rule string, spans {SPANS}"


def found_spans(rule: Rule, rank: int) -> Column:
    """Places (code points, end exclusive) of a rule's matches in ``text``.

    The matches lie between the parts into which they split the text, so the lengths of
    both give their places.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("all"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("own"))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("spans"))

    def step(seen, m):
        begin = seen["at"] + m["gap"]
        end = begin + F.coalesce(m["all"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(m["own"] >= rule.least, F.concat(
            seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    spans = F.aggregate(matches, start, step, lambda seen: seen["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.expr(f"cast(array() as {SPANS})"))


def blob_of(text: Column) -> Column:
    """The digest by which a text is known; a null text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (blob, rule, spans): one for every pair of a text in ``docs`` and a
    rule version that ``ledger`` does not have, also where nothing was found."""
    if ledger is None:
        ledger = docs.sparkSession.createDataFrame([], LEDGER)
    blobs = (docs.select("text", blob_of(F.col("text")).alias("blob")).groupBy("blob")
             .agg(F.first(F.coalesce("text", F.lit(""))).alias("text")))
    known = ledger.groupBy("blob").agg(F.collect_set("rule").alias("known"))
    parts = [F.when(~F.coalesce(F.array_contains("known", rule.key), F.lit(False)),
                    F.struct(F.lit(rule.key).alias("rule"), found_spans(rule, rank).alias("spans")))
             for rank, rule in enumerate(rules)]
    return (blobs.join(known, "blob", "left")
            .select("blob", F.explode(F.array_compact(F.array(*parts))).alias("found"))
            .select("blob", "found.rule", "found.spans"))


def spans_by_blob(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All findings of the current rule versions in each text, in the order of their start."""
    return (ledger.where(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0))
            .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")))


def find_secrets(docs: DataFrame, ledger: DataFrame,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each document's findings: doc_id, blob and spans, empty where there are none.

    ``ledger`` holds the scanned texts (see :func:`scan_unseen`). Every row of ``docs``
    gives a row, also repeated ones and null ids; a null text is an empty one.
    """
    none = F.expr(f"cast(array() as {SPANS})")
    return (docs.select("doc_id", blob_of(F.col("text")).alias("blob"))
            .join(spans_by_blob(ledger, rules), "blob", "left")
            .select("doc_id", "blob", F.coalesce("spans", none).alias("spans")))


def mask_secrets(docs: DataFrame, ledger: DataFrame, mask: str = "[secret]",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every finding replaced by ``mask``; the rest stays as it is, other
    columns of any name included. Findings that overlap have one mask."""
    text = F.col("row.text")
    start = F.expr("struct(0 as at, cast(array() as array<string>) as parts)")
    masked = F.aggregate(
        "spans", start, lambda seen, s: F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"),
            F.when(s["start"] < seen["at"], seen["parts"]).otherwise(F.array_append(
                seen["parts"], F.substring(text, seen["at"] + 1, s["start"] - seen["at"]))).alias("parts")),
        lambda seen: F.array_join(F.array_append(
            seen["parts"], F.substring(text, seen["at"] + 1, F.length(text))), mask))
    rows = docs.select(F.struct("*").alias("row"), blob_of(F.col("text")).alias("blob"))
    return (rows.join(spans_by_blob(ledger, rules), "blob", "left")
            .select(F.col("row").withField("text", F.when(F.col("spans").isNull(), text).otherwise(masked))
                    .alias("row")).select("row.*"))
