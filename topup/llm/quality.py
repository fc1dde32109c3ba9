"""Quality rules for documents, learned as a decision list from labelled documents.

Text statistics are plain column expressions. A decision list is an ordered set of
conjunctions of thresholds on them, each of which rejects documents. It is learned by
sequential covering: a rule grows by the condition that separates best, is pruned on
labelled documents that it was not grown on, and takes the documents it covers out before
the next one is grown. The list is applied as one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup.llm.staging import staged

SPACE = r"[\x20\x09-\x0D]"

# Labelled documents that a list is learned from, chosen by a hash of their ids.
LABELLED_ROWS = 20_000

# Thresholds tried for each statistic, the most rules of a list and conditions of a rule,
# and how pure a rule must be on labelled documents to be kept.
THRESHOLDS = 24
MOST_RULES = 12
MOST_CONDITIONS = 4
LEAST_PRECISION = 0.9
LEAST_COVERED = 3

FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its doc_id and n_words, word_chars, n_symbols, n_capitals, n_marks,
    n_lines (lines with a word), n_dup_lines (equal to an earlier line) and n_repeat_words
    (words in runs of three that occur twice or more). A null text has no words.

    Runs of three words are sorted by a hash and their place, so that equal runs stand side by
    side; neighbours are then compared word for word.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", F.array_remove(F.split(text, SPACE + "+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("[!?]")).cast("long").alias("n_marks"))
    keyed = split.selectExpr(
        "doc_id", "words", "n_symbols", "n_capitals", "n_marks",
        "cast(size(words) as long) as n_words",
        "cast(length(array_join(words, '')) as long) as word_chars",
        "cast(size(lines) as long) as n_lines",
        "cast(size(lines) - size(array_distinct(lines)) as long) as n_dup_lines",
        """if(size(words) < 3, cast(array() as array<struct<hash:bigint,at:int>>), sort_array(slice(transform(
             arrays_zip(words, slice(words, 2, size(words)), slice(words, 3, size(words))),
             (run, i) -> struct(xxhash64(run) as hash, i as at)), 1, size(words) - 2))) as runs""")
    kept = [c for c in keyed.columns if c not in ("words", "runs")]
    # Each run with those before and after it in the order of hashes.
    near = keyed.selectExpr("words", *kept, """filter(transform(arrays_zip(
        runs, concat(array(null), runs), slice(runs, 2, size(runs) + 1)),
        z -> named_struct('x', z.runs, 'a', z.`1`, 'b', z.`2`)), z -> z.x is not null and (
        z.x.hash <=> z.a.hash or z.x.hash <=> z.b.hash)) as runs""")

    def same(other: str) -> str:
        return " and ".join(f"get(words, z.x.at + {k}) = get(words, {other}.at + {k})" for k in range(3))

    equal = near.selectExpr(*kept, f"""sort_array(transform(filter(runs, z ->
        ({same('z.a')}) or ({same('z.b')})), z -> z.x.at)) as places""")
    # A generator keeps later filters from being pushed below, where each use of a column
    # would compute all the steps above again.
    return equal.selectExpr(f"""inline(array(struct({', '.join(kept)}, cast(aggregate(
        transform(places, (p, i) -> least(3, coalesce(get(places, i + 1) - p, 3))),
        0, (a, b) -> a + b) as long) as n_repeat_words)))""")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def labelled_cases(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS):
    """Counts of labelled documents by binned statistics, and the bins' thresholds.

    Documents that the fixed base rules reject are left out: the list decides on the rest.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    wanted = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    cases = staged(
        text_statistics(wanted).where(~base_failed())
        .select("doc_id", *(F.expr(e).alias(f) for f, e in FEATURES.items())), "quality-cases")
    steps = [k / THRESHOLDS for k in range(1, THRESHOLDS)]
    row = cases.agg(*(F.percentile_approx(f, steps, 1000).alias(f) for f in FEATURES)).first()
    cuts = {f: sorted(set(row[f] or [])) for f in FEATURES}
    binned = cases.join(F.broadcast(chosen), "doc_id").select(
        (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
        *(sum((F.when(F.col(f) >= c, 1).otherwise(0) for c in cuts[f]), F.lit(0)).alias(f)
          for f in FEATURES))
    counts = binned.groupBy(*binned.columns).count().collect()
    return [(r.asDict(), r["count"]) for r in counts], cuts


def learn_rules(cases: list[tuple[dict, int]], cuts: dict[str, list[float]]) -> list[Rule]:
    """An ordered list of rules that cover low-quality cases. No cases give no rules."""

    names = list(FEATURES)
    bins = np.array([[c[f] for f in names] for c, _ in cases], np.int64).reshape(-1, len(names))
    many = np.array([n for _, n in cases], float)
    bad = np.array([c["bad"] for c, _ in cases], bool)
    held = np.array([c["held"] for c, _ in cases], bool)

    def covers(rule):
        inside = np.ones(len(many), bool)
        for f, above, k in rule:
            inside &= (bins[:, f] >= k) == above
        return inside

    def tally(inside):
        return many[inside & bad].sum(), many[inside & ~bad].sum()

    def worth(rule, rows):
        b, g = tally(rows & covers(rule))
        return (b + 1) / (b + g + 2)

    def best_condition(inside):
        """The condition with the highest gain in purity, weighed by the bad cases it keeps."""
        b, g = tally(inside)
        found = (0.0, None)
        for f, name in enumerate(names):
            last = len(cuts[name]) + 1
            totals = [np.bincount(bins[x, f], many[x], last) for x in (inside & bad, inside & ~bad)]
            above = [t[::-1].cumsum()[::-1][1:] for t in totals]
            for side in (True, False):
                kb, kg = above if side else (b - above[0], g - above[1])
                gain = kb * (np.log2((kb + 1e-9) / (kb + kg + 1e-9)) - np.log2((b + 1e-9) / (b + g + 1e-9)))
                if len(gain) and gain.max() > found[0] + 1e-9:
                    found = (gain.max(), (f, side, int(gain.argmax()) + 1))
        return found[1]

    rules, left = [], np.ones(len(many), bool)
    while len(rules) < MOST_RULES:
        rule, inside = [], left & ~held
        while all(tally(inside)) and len(rule) < MOST_CONDITIONS:
            condition = best_condition(inside)
            if condition is None:
                break
            rule.append(condition)
            inside &= covers([condition])
        while len(rule) > 1 and worth(rule[:-1], left & held) >= worth(rule, left & held):
            rule = rule[:-1]
        b, g = tally(left & covers(rule))
        if not rule or b < LEAST_COVERED or b < LEAST_PRECISION * (b + g):
            break
        rules.append(tuple(Condition(names[f], above, cuts[names[f]][k - 1]) for f, above, k in rule))
        left &= ~covers(rule)
    return rules


def base_failed() -> Column:
    """Fixed rules: fewer than 50 words, or more than half of them in repeated runs."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule of the list that rejects a document, from 1, else null."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        verdict = F.when(holds, number).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document with base_failed, the first learned rule that rejects it
    and kept, false if either does.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 is bad); other columns
    are ignored. Repeated rows are judged each; without labels only the base rules count.
    """
    return judged(docs, learn_rules(*labelled_cases(docs, labels)))


def judged(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    return (text_statistics(docs).withColumn("base_failed", base_failed())
            .withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the base rules nor the learned list reject; a good text stays
    also where another one with its doc_id goes."""
    rules = learn_rules(*labelled_cases(docs, labels))
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("version"))
    rejected = judged(docs.select(key.alias("doc_id"), "text"), rules).where("not kept") \
        .select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(rejected, key.eqNullSafe(F.col("rejected")), "left_anti")
