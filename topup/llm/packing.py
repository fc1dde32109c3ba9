"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; every piece then has one of at most
``capacity`` lengths, so the whole problem is the histogram of lengths. Near-equal lengths
form groups, so that one way of filling a sequence with them serves many pieces. How often to
use each filling is the configuration linear program, solved by multiplicative weights:
groups that lag behind in coverage get dearer, and a knapsack dynamic program finds the most
valuable fillings at those prices. The uses are rounded to whole numbers of the same sum, and each
use takes pieces of its groups that leave the least space; what rounding leaves over is
placed by best fit. The histogram and the plan are bounded by the capacity, not by the input;
Spark numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup.llm.staging import staged
from topup.llm.tokens import WORD_TOKENIZER, encoder, slices

SEQUENCE_TOKENS = 2048
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"

# The most groups of near-equal lengths.
GROUPS = 128

# Pricing rounds of the linear program, and how fast prices react.
ROUNDS = 120
REACTION = 8.0

# The solution may use a good filling by so much too seldom and a poor one instead; the most
# used ones come first and go on until their pieces end.
TOLERANCE = 0.02


def knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int):
    """Best value of every free space, and the length to take first in it (0: none)."""
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(1, capacity + 1):
        best[space], take[space] = best[space - 1], 0
        if upto[space]:
            fits = lengths[:upto[space]]
            values = prices[:upto[space]] + best[space - fits]
            k = values.argmax()
            if values[k] > best[space]:
                best[space], take[space] = values[k], fits[k]
    return best, take


def filling(first: int, take: np.ndarray, capacity: int) -> Counter:
    """The most valuable way of filling a sequence that holds a piece of length ``first``."""
    found, space = Counter([first]), capacity - first
    while space > 0:
        length = int(take[space])
        if length:
            found[length] += 1
        space -= length or 1
    return found


def solve_fillings(counts: dict[int, int], capacity: int) -> dict[tuple, float]:
    """Fractional solution of the configuration linear program: filling -> number of uses.

    A filling is a tuple of (length, pieces of it), longest first.
    """
    lengths = np.array(sorted(counts))
    wanted = np.array([counts[x] for x in lengths], float)
    place = {int(x): i for i, x in enumerate(lengths)}
    covered, uses = np.zeros(len(lengths)), Counter()
    for _ in range(ROUNDS):
        lag = covered / wanted
        prices = lengths * np.exp(-REACTION * (lag - lag.min()))
        best, take = knapsack(prices, lengths, capacity)
        needed = wanted / ROUNDS
        for i in np.argsort(-(prices + best[capacity - lengths]) / (1 + lag)):
            if needed[i] <= 0:
                continue
            fill = filling(int(lengths[i]), take, capacity)
            rows = [place[x] for x in fill]
            step = needed[i] / fill[int(lengths[i])]
            served = step * np.array(list(fill.values()))
            covered[rows] += served
            needed[rows] -= served
            uses[tuple(sorted(fill.items(), reverse=True))] += step
    scale = (covered * lengths).sum() / (wanted * lengths).sum()
    return {fill: x / scale for fill, x in uses.items()}


def best_fit(counts: dict[int, int], capacity: int) -> Counter:
    """Fill sequences one by one, always with the longest piece that still fits."""
    left, plan = Counter({x: n for x, n in counts.items() if n > 0}), Counter()
    lengths = sorted(left)
    while lengths:
        space, fill = capacity, Counter()
        while (k := np.searchsorted(lengths, space, side="right")) > 0:
            length = lengths[k - 1]
            many = min(left[length], space // length)
            fill[length] += many
            left[length] -= many
            space -= many * length
            if not left[length]:
                lengths.pop(k - 1)
        again = min(left[x] // n for x, n in fill.items())
        for x, n in fill.items():
            left[x] -= again * n
        lengths = [x for x in lengths if left[x]]
        plan[tuple(sorted(fill.items(), reverse=True))] += 1 + again
    return plan


def of_group(group: int, grain: int) -> slice:
    """The lengths of a group."""
    return slice(group * grain - grain // 2, group * grain + (grain + 1) // 2)


def matching_pieces(fill: tuple, grain: int, left: np.ndarray) -> Counter:
    """Take pieces for one use of a filling of groups out of ``left``, the number of pieces of
    each length: the longest of each group, the last two so that they leave the least space."""
    groups, space, found = [g for g, many in fill for _ in range(many)], len(left) - 1, Counter()

    def use(length):
        found[length] += 1
        left[length] -= 1
        return space - length

    for k, group in enumerate(groups[:-1]):
        part = of_group(group, grain)
        lengths = part.start + np.flatnonzero(left[part])[::-1]
        lengths = lengths[lengths <= space]
        if len(lengths) and k < len(groups) - 2:
            space = use(int(lengths[0]))
        elif len(lengths):
            longest = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
            space = use(int(lengths[(space - lengths - longest[space - lengths]).argmin()]))
    while len(fitting := np.flatnonzero(left[:space + 1])):
        space = use(int(fitting[-1]))
    return found


def plan_by_program(left: np.ndarray) -> Counter:
    """Sequences filled by the linear program's solution; their pieces are taken out of ``left``."""
    lengths, plan = np.flatnonzero(left).tolist(), Counter()
    grain = 1 if len(lengths) <= GROUPS else -(-len(left) // GROUPS)
    groups = Counter()
    for length in lengths:
        groups[max(1, (length + grain // 2) // grain)] += int(left[length])
    total, taken = 0.5, 0
    uses = solve_fillings(groups, (len(left) - 1) // grain) if lengths else {}
    for fill, x in sorted(uses.items(), key=lambda u: (-u[1], u[0])):
        total += x * (1 + TOLERANCE)
        whole, taken = int(total) - taken, int(total)
        while whole > 0 and all(left[of_group(group, grain)].any() for group, _ in fill):
            found = matching_pieces(fill, grain, left)
            again = min(whole - 1, *(int(left[length]) // n for length, n in found.items()))
            for length, n in found.items():
                left[length] -= again * n
            plan[tuple(sorted(found.items(), reverse=True))] += 1 + again
            whole -= 1 + again
    return plan


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Counter:
    """Whole numbers of uses of each filling that place every piece exactly once.

    A filling is a tuple of (length, pieces of it), longest first.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, many in counts.items():
        left[length] = many
    whole = Counter({((capacity, 1),): int(left[capacity])} if left[capacity] else {})
    left[capacity] = 0
    plan = whole + plan_by_program(left)
    return plan + best_fit({int(x): int(left[x]) for x in np.flatnonzero(left)}, capacity)


def places(plan: Counter) -> dict[str, np.ndarray]:
    """For runs of equally long pieces, in the order of (length, number): where they go."""
    rows, numbered, sequence = [], Counter(), 0
    for fill, uses in sorted(plan.items(), reverse=True):
        offset = 0
        for length, many in fill:
            rows.append((length, numbered[length], many, sequence, offset))
            numbered[length] += uses * many
            offset += length * many
        sequence += uses
    rows.sort()
    names = ("length", "first", "many", "sequence", "offset")
    return dict(zip(names, np.array(rows, np.int64).reshape(-1, 5).T))


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every whole document, each with its number
    ``nth`` among the pieces of its length in its partition ``part``."""

    def pieces(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part, encode = TaskContext.get().partitionId(), encoder(tokenizer_file).encode
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            keys = np.asarray(batch.column(0).to_pylist(), object)
            for at, texts in slices(batch.column(1)):
                ids, counts = encode(texts)
                raw = np.insert(ids, np.cumsum(counts), end_id).astype("<u4").tobytes()
                sizes = counts + 1
                many = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(texts)), many)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                ends = np.cumsum(length) * 4
                nth = np.empty(len(doc), np.int64)
                order = np.argsort(length, kind="stable")
                kinds, first, n = np.unique(length[order], return_index=True, return_counts=True)
                nth[order] = np.arange(len(doc)) - np.repeat(first - seen[kinds], n)
                seen[kinds] += n
                crc = [zlib.crc32(raw[b - 4 * k:b]) for b, k in zip(ends.tolist(), length.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(keys[at + doc].tolist(), pa.int64()),
                    "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                    "part": pa.array(np.full(len(doc), part), pa.int32()),
                    "nth": pa.array(nth, pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE)


def pack_documents(docs: DataFrame, tokenizer_file: str = WORD_TOKENIZER, end_id: int = 0,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty text is a
    piece of the end id alone; repeated rows are packed as often as they occur; an empty
    table gives no rows. Returns doc_id, piece, start, length, ids_crc32, sequence_id and
    offset; a sequence's pieces lie one after the other from offset 0.
    """
    pieces = staged(cut_pieces(docs, tokenizer_file, end_id, capacity), "pieces")
    runs = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = runs.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in
              runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(plan_sequences(counts, capacity))

    def placed(batches):
        import pyarrow as pa

        keys = table["length"] << 44 | table["first"]
        for batch in batches:
            length, number = np.asarray(batch["length"]), np.asarray(batch["number"])
            run = np.searchsorted(keys, length << 44 | number, side="right") - 1
            along = number - table["first"][run]
            many = table["many"][run]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(table["sequence"][run] + along // many),
                 pa.array(table["offset"][run] + along % many * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(bases, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("base") + F.col("nth")).alias("number"))
            .mapInArrow(placed, "doc_id long, piece int, start long, length long, "
                                "ids_crc32 long, sequence_id long, offset long"))
