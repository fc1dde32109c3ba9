"""Which of the sets held in one task are linked, that is, have a high Jaccard similarity.

A link is wanted only between sets that no earlier links join, so a group of many near
copies costs about one comparison for each of them. Others are ruled out by a bound: each
set is a row of bits, where a bit says whether an odd number of its hashes fell there. Two
sets differ in at least as many hashes as their rows differ in bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Cells of a table of bits that are made at a time.
CELLS = 1 << 24


class CloseSets:
    """Sets of hashes with the groups that links have joined so far."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], percent: int):
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        order = np.argsort(sizes, kind="stable")
        self.ids, self.sizes, self.percent = ids[order], sizes[order], percent
        self.sets = [sets[i] for i in order]
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many hashes set ``one`` has in common with each of the others."""
        flat = np.concatenate([self.sets[j] for j in others])
        own = self.sets[one]
        at = np.searchsorted(own, flat)
        found = own[np.minimum(at, len(own) - 1)] == flat
        ends = np.cumsum(self.sizes[others])
        return np.diff(np.concatenate([[0], np.cumsum(found)[ends - 1]]))

    def linked(self, shared: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (self.sizes[one] + self.sizes[others] - shared)

    def join(self, one: int, other: int) -> None:
        """Note a link and unite the groups of both ends."""
        if self.group[one] != self.group[other]:
            self.links.append((int(self.ids[one]), int(self.ids[other])))
            self.group[self.group == self.group[other]] = self.group[one]

    def differing(self, sizes: np.ndarray) -> np.ndarray:
        """The most hashes in which two linked sets of so many hashes together differ."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def bit_rows(self, members: np.ndarray, width: int) -> np.ndarray:
        """Rows of ``width`` bits, as 64-bit numbers."""
        rows = []
        step = max(1, CELLS // width)
        for start in range(0, len(members), step):
            part = members[start:start + step]
            cell = np.concatenate([self.sets[j] for j in part]) >> np.uint64(65 - width.bit_length())
            row = np.repeat(np.arange(len(part)), self.sizes[part])
            odd = np.bincount(row * width + cell.astype(np.int64), minlength=len(part) * width) & 1
            rows.append(np.packbits(odd.astype(np.uint8).reshape(-1, width), axis=1).view(np.uint64))
        return np.concatenate(rows)

    def bands(self, members: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Members of about one size, followed by the larger ones that they can be linked
        with, and how many there are of the former. ``members`` rise."""
        sizes, start = self.sizes[members], 0
        while start < len(members):
            top = sizes[start] * 100 // self.percent
            end = int(np.searchsorted(sizes, top, side="right"))
            last = int(np.searchsorted(sizes, top * 100 // self.percent, side="right"))
            yield members[start:last], end - start
            start = end

    def compare(self, members: np.ndarray, likely: Callable | None = None) -> None:
        """Find the links that still matter among ``members``.

        ``likely(one, others)`` may leave out sets that are no candidates for set ``one``.
        """
        for band, own in self.bands(members):
            if len(band) < 2:
                continue
            most = int(self.differing(2 * self.sizes[band[-1]]))
            width = 1 << max(6, (min(most * most, 16 * most)).bit_length())
            bits = self.bit_rows(band, width)
            for i in range(own):
                one = band[i]
                rest = np.flatnonzero(self.group[band[i + 1:]] != self.group[one]) + i + 1
                if likely is not None and len(rest):
                    rest = rest[likely(one, band[rest])]
                if not len(rest):
                    continue
                apart = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
                good = apart <= self.differing(self.sizes[one] + self.sizes[band[rest]])
                rest = band[rest[good][np.argsort(apart[good], kind="stable")]]
                while len(rest):
                    if self.linked(self.shared(one, rest[:1]), one, rest[:1])[0]:
                        self.join(one, rest[0])
                    rest = rest[1:][self.group[rest[1:]] != self.group[one]]
