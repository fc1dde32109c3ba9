"""Near copies found by the collisions of MinHash signatures.

A signature has one value for each of a number of random orders of all shingles: the first
shingle of the set. Two sets agree on a value with a chance equal to their similarity. Each
document is posted under its (coordinate, value) pairs; those who meet there have their
collisions counted, and pairs above a threshold are checked on their full sets.

With 48 coordinates and at least 26 collisions, a pair of 85 per cent similarity is missed
with a chance of about one in ten million.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup.llm.close_sets import CloseSets
from topup.llm.groups import grouped_documents
from topup.llm.shingles import MIX, mixed

SHINGLE_WORDS = 5
PERCENT = 85
COORDINATES = 48
LEAST_COLLISIONS = 26

# Hashes of a set that are put in all orders at once, which takes 0.8 MB.
BLOCK_HASHES = 2048

ORDERS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64) * MIX) | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The first hash of a set in each of the random orders."""
    blocks = (hashes[at:at + BLOCK_HASHES] for at in range(0, len(hashes), BLOCK_HASHES))
    return np.min([(block * ORDERS[:, None]).min(axis=1) for block in blocks], axis=0)


def posting_marks(hashes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The (coordinate, value) pairs of a set as one number each, of which close sets share some."""
    return [(LEAST_COLLISIONS, mixed(signature(hashes) + ORDERS).view(np.int64))]


def join_by_collisions(sets: CloseSets, members: np.ndarray) -> None:
    """Count collisions, skipping a pair once too few coordinates are left for it to get
    above the threshold, and check the pairs that are left."""
    values = np.array([signature(sets.sets[i]) for i in members])
    half = COORDINATES // 2

    def likely(one, others):
        count = (values[others, :half] == values[one, :half]).sum(axis=1)
        left = np.flatnonzero(count >= LEAST_COLLISIONS - (COORDINATES - half))
        count = count[left] + (values[others[left], half:] == values[one, half:]).sum(axis=1)
        return left[count >= LEAST_COLLISIONS]

    sets.compare(members, likely)


def near_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id, the smallest doc_id that is
    reached over pairs with 85 per cent of their runs of five words in common, and ``kept``,
    whether it is that document itself.

    ``docs`` needs doc_id and text; other columns are ignored. Texts without words are
    linked with nothing and kept. Repeated rows come out alike. A null doc_id is never the
    smallest unless its group has no other; it is then null, and the row is kept.
    """
    return grouped_documents(docs, SHINGLE_WORDS, PERCENT, posting_marks, join_by_collisions).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
