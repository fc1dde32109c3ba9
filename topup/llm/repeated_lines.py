"""Removing lines and passages that occur again in other documents or further down in the
same one.

Every line that has a word is hashed, whatever its length. Passages also recur inside other
lines, so the text is hashed once more in chunks that end where sentences end, and in long
sentences at places that the words around them determine: a copied passage falls into the
same chunks wherever it stands. Of all units with one digest the earliest stays, by doc_id
and place. Later lines and chunks are cut out of their documents where enough of them follow
each other: a short line that many texts have, such as a closing brace, stays unless the
paragraph around it was copied too. The cut places are kept as offsets into the original text.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup.llm.shingles import MIX, mixed
from topup.llm.staging import staged

# Fewer repeated words in a row recur by chance and say nothing about copying.
PASSAGE_WORDS = 20

# Shorter sentences and lines recur by chance next to a passage.
SURE_WORDS = 5

# Words on either side that decide whether a long sentence is divided at a word.
REACH = 7

# Characters hashed at a time, which bounds the worker's memory.
SLICE_CHARS = 500_000

SENTENCE_ENDS = frozenset(".!?。！？")
UNIT = "doc_id long, version long, start int, words int, digest binary"
RESULT = "doc_id long, text string, n_removed long, removed array<struct<start:int,end:int,kept_in:long>>"


def chunk_starts(hashes: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Places of words that begin a chunk: those that open a sentence, and those whose hash
    is the smallest within reach. The first word must open a sentence."""
    keys = np.where(opens, np.uint64(0), hashes | np.uint64(1))
    padded = np.pad(keys, REACH)
    least = np.ones(len(keys), bool)
    for k in range(1, REACH + 1):
        least &= keys < padded[REACH - k:len(padded) - REACH - k]
        least &= keys <= padded[REACH + k:len(padded) - REACH + k]
    return np.flatnonzero(opens | least)


def text_units(texts: list[str]):
    """Lines and chunks of texts: which text, first word, number of words and digest. Digests
    ignore case and spacing; lines have 128 bits and chunks 64, so they never meet."""
    import xxhash

    words, firsts, owner, start, many, digests = [], [], [], [], [], []
    for i, text in enumerate(texts):
        firsts.append(len(words))
        for line in text.split("\n"):
            if found := line.lower().split():
                owner.append(i)
                start.append(len(words) - firsts[i])
                many.append(len(found))
                digests.append(xxhash.xxh3_128_digest(" ".join(found).encode()))
                words += found
    if not words:
        return [], [], [], []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    opens = np.fromiter((w[-1] in SENTENCE_ENDS for w in words), bool, len(words))
    opens = np.append(True, opens[:-1])
    firsts = np.array(firsts)
    opens[firsts[firsts < len(words)]] = True
    at = chunk_starts(hashes, opens)
    sizes = np.diff(np.append(at, len(words)))
    inside = (np.arange(len(words)) - np.repeat(at, sizes)).astype(np.uint64)
    chunks = mixed(np.add.reduceat(mixed(hashes + (inside + np.uint64(1)) * MIX), at)).tobytes()
    text_of = np.searchsorted(firsts, at, side="right") - 1
    return (owner + text_of.tolist(), start + (at - firsts[text_of]).tolist(), many + sizes.tolist(),
            digests + [chunks[k:k + 8] for k in range(0, len(chunks), 8)])


def repeatable_units(docs: DataFrame) -> DataFrame:
    """Lines and chunks of every document with their place, counted in words."""

    def units(batches):
        import pyarrow as pa

        def rows(keys, versions, texts):
            owner, start, many, digests = text_units(texts)
            return pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in owner], pa.int64()), pa.array([versions[i] for i in owner], pa.int64()),
                 pa.array(start, pa.int32()), pa.array(many, pa.int32()), pa.array(digests, pa.binary())],
                names=["doc_id", "version", "start", "words", "digest"])

        for batch in batches:
            keys, versions, texts, chars = [], [], [], 0
            for key, version, text in zip(batch["doc_id"], batch["version"], batch["text"]):
                keys.append(key.as_py())
                versions.append(version.as_py())
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars >= SLICE_CHARS:
                    yield rows(keys, versions, texts)
                    keys, versions, texts, chars = [], [], [], 0
            yield rows(keys, versions, texts)

    return docs.select("doc_id", "version", "text").mapInArrow(units, UNIT)


def passages(chunks: list[dict]) -> list[tuple[int, int, int | None]]:
    """First word, end and earlier document of the repeated passages, given a text's repeated
    lines or chunks in order. A short chunk counts at the end of a passage only if the earlier document
    has it next to the same chunk."""
    runs, last = [], None
    for u in chunks:
        u["sure"] = u["words"] >= SURE_WORDS
        if last and last["start"] + last["words"] == u["start"]:
            if last["kept_in"] == u["kept_in"] and last["origin"] + last["words"] == u["origin"]:
                last["sure"] = u["sure"] = True
            runs[-1].append(u)
        else:
            runs.append([u])
        last = u
    found = []
    for run in runs:
        sure = [u for u in run if u["sure"]]
        if sum(u["words"] for u in sure) >= PASSAGE_WORDS:
            found.append((sure[0]["start"], sure[-1]["start"] + sure[-1]["words"], sure[0]["kept_in"]))
    return found


def within(units: list[dict], runs: list[tuple[int, int, int | None]]):
    """The units that lie in one of the runs, both in order."""
    runs = iter(runs)
    run = next(runs, None)
    for u in units:
        while run and run[1] <= u["start"]:
            run = next(runs, None)
        if run and run[0] <= u["start"]:
            yield u


def cut_places(text: str, repeated: list[dict]) -> list[tuple[int, int, int | None]]:
    """Start, end and earlier document of every place to cut, in order, for the repeated
    units of a text. A line goes with its line break, a part of one with the blanks after it."""
    repeated = sorted(repeated, key=lambda u: u["start"])
    whole = [u for u in repeated if u["line"]]
    lines = {u["start"]: u["kept_in"] for u in within(whole, passages(whole))}
    runs = passages([u for u in repeated if not u["line"]])
    found, at, first, joined = [], 0, 0, None
    for line in text.split("\n"):
        many, stop = len(line.split()), min(at + len(line) + 1, len(text))
        if many and first in lines:
            found.append((at, stop, lines[first]))
            joined = None
        elif many:
            while runs and runs[0][1] <= first:
                runs.pop(0)
            places = None
            for run in runs:
                a, b = max(run[0] - first, 0), min(run[1] - first, many)
                if a >= many:
                    break
                if (a, b) == (0, many):
                    start, end = at, stop
                else:
                    places = places or [at + m.start() for m in re.finditer(r"\S+", line)] + [at + len(line)]
                    start, end = places[a], places[b]
                if joined is run and found[-1][1] == start:
                    start = found.pop()[0]
                found.append((start, end, run[2]))
                joined = run
        at, first = at + len(line) + 1, first + many
    return found


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text without repeated lines and passages, n_removed, and
    removed, the cut places of the original text with an earlier document that has them.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty texts stay as
    they are. Rows that repeat a doc_id and text count as one document and come out alike;
    rows with one doc_id and different texts are ranked by a hash of the text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("version", F.xxhash64("text"))
    units = repeatable_units(docs)
    place = F.struct("doc_id", "version", "start")
    # Written out, so that the join can divide the copies of a very common unit.
    kept = staged(units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .where("first != last").select("digest", "first"), "repeated-units")
    repeated = (units.join(kept, "digest").where(~place.eqNullSafe(F.col("first")))
                .select(F.col("doc_id").alias("cut_id"), F.col("version").alias("cut_version"),
                        F.struct("start", "words", F.col("first.doc_id").alias("kept_in"),
                                 F.col("first.start").alias("origin"),
                                 (F.length("digest") == 16).alias("line")).alias("unit"))
                .groupBy("cut_id", "cut_version").agg(F.collect_set("unit").alias("repeated")))

    def cut(batches):
        import pyarrow as pa

        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kept_in", pa.int64())]))
        for batch in batches:
            texts, removed = [], []
            for text, repeated in zip(batch["text"], batch["repeated"]):
                text = text.as_py()
                places = cut_places(text, repeated.as_py()) if repeated.is_valid else []
                if places:
                    ends = [0, *(end for _, end, _ in places)]
                    starts = [*(start for start, _, _ in places), len(text)]
                    text = "".join(text[a:b] for a, b in zip(ends, starts))
                texts.append(text)
                removed.append([dict(zip(("start", "end", "kept_in"), p)) for p in places] or None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()),
                 pa.array([len(r or ()) for r in removed], pa.int64()), pa.array(removed, kind)],
                names=["doc_id", "text", "n_removed", "removed"])

    same = docs["doc_id"].eqNullSafe(F.col("cut_id")) & (docs["version"] == F.col("cut_version"))
    return docs.join(repeated, same, "left").select("doc_id", "text", "repeated").mapInArrow(cut, RESULT)
