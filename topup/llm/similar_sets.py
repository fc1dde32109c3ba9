"""Groups of documents whose sets of word n-grams have a high Jaccard similarity.

One minus the similarity is a metric, so distances to a few pivots tell which sets may be
close to each other. Distances between unrelated texts are all close to one, where no pivot
tells them apart; the join therefore works in regions of related texts:

1. A set is cut into parts by ranges of its hashes, so many that two sets within the
   threshold must agree on several. Sets that agree on enough of them form a region.
2. In a region, pivots create Voronoi cells. Triangle-inequality windows copy the sets near
   a border into the cells behind it, and each cell is joined in the same way again, until
   it is small or all its sets are equally far from each other; these are compared directly.

No link between groups is lost, whatever the size of a region.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup.llm.cells import PIVOTS, within_reach
from topup.llm.close_sets import CloseSets
from topup.llm.groups import grouped_documents, one_of_each_group
from topup.llm.shingles import MIX, mixed

SHINGLE_WORDS = 4
PERCENT = 85

# From what similarity on, in runs of how many words, a corpus keeps only one document.
COPY_WORDS = 5
COPY_PERCENT = 80

# Regions of up to so many sets are compared directly.
DIRECT_SETS = 512


@lru_cache(maxsize=1 << 16)
def cuts_of(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """(class, number of parts, parts that must agree) for a set of ``size``: its own size
    class and, if a set of the next class can be close, that one."""
    number, low = 0, 1
    while (high := low * 100 // percent * 100 // percent) < size:
        number, low = number + 1, high + 1
    found = []
    while len(found) < 2 and 100 * size >= percent * low:
        differing = 2 * high * (100 - percent) // (100 + percent)
        parts = 1 if not differing else differing + max(3 + differing // 5, 12 - differing)
        found.append((number + len(found), parts, parts - differing))
        low = high + 1
        high = low * 100 // percent * 100 // percent
    return tuple(found)


def part_marks(hashes: np.ndarray, percent: int = PERCENT) -> list[tuple[int, np.ndarray]]:
    """Per size class, how many marks close sets share at least, and the marks: hashes of the
    parts that are not empty. Sets that may agree on empty parts alone have one more."""
    found = []
    for number, parts, agree in cuts_of(len(hashes), percent):
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        seed = mixed(np.array([number + 1], np.uint64) * MIX)
        marks = mixed(np.add.reduceat(mixed(hashes), first) + mixed(part[first] + seed))
        need = agree - (parts - len(first))
        if need <= 0:
            marks = np.append(marks, mixed(seed + np.uint64(1)))
        found.append((need, marks.view(np.int64)))
    return found


def join_region(sets: CloseSets, members: np.ndarray) -> None:
    """Join the sets of a region recursively, by Voronoi cells with windows."""
    if len(members) <= DIRECT_SETS:
        return sets.compare(members)
    order = np.argsort(mixed(sets.ids[members].view(np.uint64)), kind="stable")
    distances = []
    for pivot in members[order[:PIVOTS]]:
        shared = sets.shared(pivot, members)
        distances.append(1 - shared / (sets.sizes[pivot] + sets.sizes[members] - shared))
        for other in members[sets.linked(shared, pivot, members)]:
            sets.join(pivot, other)
    cells = within_reach(np.array(distances).T, sets.percent).T
    if cells.sum(axis=1).max() > 0.7 * len(members):
        return sets.compare(members)
    for cell in cells:
        if cell.any():
            join_region(sets, members[cell])


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id that is
    reached over pairs of at least ``percent`` per cent similarity.

    ``docs`` needs doc_id and text; other columns are ignored. Texts without words are
    linked with nothing. Repeated rows come out alike. A null doc_id is never the smallest
    unless its group has no other.
    """
    return grouped_documents(docs, size, percent, lambda hashes: part_marks(hashes, percent),
                             join_region).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that are similar to one with a smaller doc_id: at least
    80 per cent of their runs of five words are the same, directly or over other documents.

    Documents without words stay. Of repeated rows of a document one stays; different texts
    with one doc_id are different documents.
    """
    return one_of_each_group(docs, grouped_documents(
        docs, COPY_WORDS, COPY_PERCENT, lambda hashes: part_marks(hashes, COPY_PERCENT), join_region))
