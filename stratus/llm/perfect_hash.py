"""Minimal perfect hashes of term sets, with the terms stored to tell members from others.

Each level is an array of flags. A term alone on its flag sets it; terms that
meet go to the next level, under another hash. A term's slot is the number of
flags set before its own, so slots are dense. Looking up a term that is no
member ends at a free flag or at another term's slot, which the stored term
reveals.
"""

from __future__ import annotations

import numpy as np
import xxhash

FLAGS_PER_TERM = 1.5


class PerfectHash:
    def __init__(self, terms: list[bytes]):
        """``terms`` are distinct."""
        self.levels: list[np.ndarray] = []  # slot of each flag, below zero where it is free
        ordered: list[bytes] = []
        while terms:
            size = int(FLAGS_PER_TERM * len(terms)) + 1
            at = np.fromiter((self.place(t, len(self.levels), size) for t in terms), np.int64, len(terms))
            alone = np.bincount(at, minlength=size) == 1
            slots = np.where(alone, len(ordered) + np.cumsum(alone) - 1, -1).astype(np.int32)
            here = np.flatnonzero(alone[at])
            ordered += [terms[i] for i in here[np.argsort(at[here])]]
            terms = [terms[i] for i in np.flatnonzero(~alone[at])]
            self.levels.append(slots)
        self.text = b"".join(ordered)
        self.ends = np.cumsum([0, *map(len, ordered)])

    @staticmethod
    def place(term: bytes, level: int, size: int) -> int:
        return xxhash.xxh64_intdigest(term, level) % size

    def __len__(self) -> int:
        return len(self.ends) - 1

    def term(self, slot: int) -> bytes:
        return self.text[self.ends[slot] : self.ends[slot + 1]]

    def find(self, term: bytes) -> int:
        """The term's slot, or -1 if it is no member."""
        for level, slots in enumerate(self.levels):
            if (slot := slots[self.place(term, level, len(slots))]) >= 0:
                return int(slot) if self.term(slot) == term else -1
        return -1
