"""A toxicity score for texts, trained to ignore which group a text mentions.

The model is a logistic regression on the words of a text and their beginnings. Besides
the labelled texts it sees each of them with its identity terms swapped for others of
their kind, and every difference between the two scores is penalised, so that neutral
mentions of a group do not raise the score.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts to learn from, chosen by a hash of their ids, and features kept.
LABELLED_ROWS = 20_000
FEATURES = 3_000
LEAST_TEXTS = 4

# Strength of the penalties on weights and on score changes by swapped terms.
SHRINK = 1e-4
FAIRNESS = 1.0
STEPS = 400

# Terms of one kind; a swap puts the next of its kind in the place of each.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian"),
    ("black", "white", "asian"), ("muslim", "christian", "jewish", "hindu"),
    ("muslims", "christians", "jews", "hindus"), ("immigrants", "citizens"),
)

WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which stand for its other forms."""
    return (word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) > n))


def text_features(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return {f for w in words for f in word_features(w)}


def swap_terms(text: str, kinds=IDENTITY_TERMS) -> str:
    """The text in lower case with every identity term replaced by the next of its kind."""
    following = {a: b for kind in kinds for a, b in zip(kind, kind[1:] + kind[:1])}
    return WORD.sub(lambda m: following.get(m[0], m[0]), text.lower())


def fit_weights(rows: list[list[int]], swapped: list[list[int]], toxic: np.ndarray, n: int,
                fairness: float = FAIRNESS) -> np.ndarray:
    """Weights of ``n`` features and, last, the constant.

    ``rows`` and ``swapped`` hold the features of each text as it is and with its terms
    swapped. Minimises mean log loss + fairness * mean squared score change + shrinkage.
    """
    def flat(lists):
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return (np.repeat(np.arange(len(lists)), sizes),
                np.fromiter((i for x in lists for i in x), np.int64, int(sizes.sum())))

    count = len(rows)
    row, col = flat(rows)
    pairs = [(a, b) for a, b in zip(rows, swapped) if a != b]
    gone_row, gone = flat([a for a, _ in pairs])
    new_row, new = flat([b for _, b in pairs])
    w = np.zeros(n + 1)
    w[n] = np.log((toxic.sum() + 1) / (count - toxic.sum() + 1))
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, STEPS + 1):
        z = np.bincount(row, w[col], count) + w[n]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / count
        slope = np.append(np.bincount(col, error[row], n) + SHRINK * w[:n], error.sum())
        if pairs:
            change = np.bincount(gone_row, w[gone], len(pairs)) - np.bincount(new_row, w[new], len(pairs))
            change *= 2 * fairness / len(pairs)
            slope[:n] += np.bincount(gone, change[gone_row], n) - np.bincount(new, change[new_row], n)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        w -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS,
                   kinds=IDENTITY_TERMS) -> tuple[dict[str, float], float]:
    """Weights by feature, and the constant, from at most ``rows`` labelled texts.

    ``labels`` needs doc_id and toxic; null labels are left out, and a document with both
    labels is toxic. Without labels the score is one half for every text.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    cases = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def counted(batches):
        import pyarrow as pa

        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                counts[int(toxic > 0)].update(text_features(text))
        names = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(names, pa.string()),
            "clean": pa.array([counts[0][f] for f in names], pa.int64()),
            "toxic": pa.array([counts[1][f] for f in names], pa.int64())})

    totals = cases.groupBy().agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not totals["n"] or not totals["toxic"] or totals["toxic"] == totals["n"]:
        share = 0.5 if not totals["n"] else (totals["toxic"] + 1) / (totals["n"] + 2)
        return {}, float(np.log(share / (1 - share)))
    clean = totals["n"] - totals["toxic"]
    # How far a feature's count among toxic texts is from what its overall count suggests.
    surprise = F.expr(f"abs(toxic - (toxic + clean) * {totals['toxic'] / totals['n']}) "
                      "/ sqrt(toxic + clean)")
    best = (cases.mapInArrow(counted, "feature string, clean long, toxic long").groupBy("feature")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(f"toxic + clean >= {LEAST_TEXTS} and clean < {clean}")
            .orderBy(surprise.desc(), "feature").limit(FEATURES).select("feature").collect())
    terms = [f for kind in kinds for term in kind for f in word_features(term)]
    place = {f: i for i, f in enumerate(dict.fromkeys([r["feature"] for r in best] + terms))}

    def encoded(batches):
        import pyarrow as pa

        def known(text):
            return sorted(place[f] for f in text_features(text) if f in place)

        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "toxic": batch["toxic"].cast(pa.int32()),
                "there": pa.array([known(t) for t in texts], pa.list_(pa.int32())),
                "swapped": pa.array([known(swap_terms(t, kinds)) for t in texts], pa.list_(pa.int32()))})

    found = cases.mapInArrow(encoded, "toxic int, there array<int>, swapped array<int>").toArrow()
    weights = fit_weights(found["there"].to_pylist(), found["swapped"].to_pylist(),
                          np.asarray(found["toxic"]) > 0, len(place))
    return {f: float(weights[i]) for f, i in place.items()}, float(weights[-1])


def score_toxicity(docs: DataFrame, model: tuple[dict[str, float], float]) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; null and empty texts get the score
    of a text without known words. Repeated rows are scored each."""
    weights, constant = model

    def scored(batches):
        import pyarrow as pa

        seen: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            sums = []
            for text in batch["text"].to_pylist():
                present = set()
                for word in set(WORD.findall((text or "").lower())):
                    known = seen.get(word)
                    if known is None:
                        if len(seen) > 500_000:
                            seen.clear()
                        known = seen[word] = tuple(f for f in word_features(word) if f in weights)
                    if known:
                        present.update(known)
                sums.append(constant + sum(weights[f] for f in sorted(present)))
            score = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
