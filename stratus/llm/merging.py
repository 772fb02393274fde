"""Byte-pair merging of many short sequences at once, on flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEVER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class MergeTable:
    """Which neighbouring symbols join, into what, and in which order.

    ``keys`` are sorted ``left * n_symbols + right``; ``merged`` and ``ranks``
    run beside them. ``together`` marks symbols that may be formed at all
    their places in one step: none of the pairs they can then be part of has
    as good a rank, so no such pair could have come in between.
    """

    n_symbols: int
    keys: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    together: np.ndarray

    @classmethod
    def build(cls, symbols: dict, ranks: dict) -> MergeTable:
        """From symbol -> id and symbol -> rank (lower first); symbols are str or bytes."""
        rows = []
        for symbol, rank in ranks.items():
            for cut in range(1, len(symbol)):
                left, right = symbols.get(symbol[:cut]), symbols.get(symbol[cut:])
                if left is not None and right is not None:
                    rows.append((left, right, symbols[symbol], rank))
        n = max(symbols.values()) + 1
        left, right, merged, rank = np.array(rows, dtype=np.int64).reshape(-1, 4).T
        own = np.full(n, NEVER)
        own[merged] = rank
        together = np.ones(n, dtype=bool)
        for part in (left, right):
            together[part[rank <= own[part]]] = False
        order = np.argsort(left * n + right)
        return cls(n, (left * n + right)[order], merged[order], rank[order], together)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each sequence until no pair is left; returns flat symbols and lengths.

        Every round finds the lowest-rank pair of every sequence and merges
        them all; sequences without a pair leave the working arrays.
        """
        row = np.repeat(np.arange(len(lengths)), lengths)
        symbols = symbols.astype(np.int64)
        done_rows, done_symbols = [], []
        while len(symbols):
            pair = symbols[:-1] * self.n_symbols + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found = (self.keys[at] == pair) & (row[:-1] == row[1:])
            rank = np.append(np.where(found, self.ranks[at], NEVER), NEVER)
            starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            sizes = np.diff(np.append(starts, len(row)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == NEVER
            if over.any():
                done_rows.append(row[over])
                done_symbols.append(symbols[over])
            take = np.flatnonzero((rank == best) & ~over)
            if len(take):
                new = self.merged[at[take]]
                first = np.append(True, row[take[1:]] != row[take[:-1]])
                # Of overlapping places, take every second one from the left.
                run = np.append(True, take[1:] != take[:-1] + 1) | first
                place = np.arange(len(take))
                even = (place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0
                use = even & (first | self.together[new])
                take, new = take[use], new[use]
                symbols[take] = new
                over[take + 1] = True
            row, symbols = row[~over], symbols[~over]
        if not done_rows:
            return np.empty(0, np.int64), np.zeros(len(lengths), np.int64)
        rows = np.concatenate(done_rows)
        order = np.argsort(rows, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(rows, minlength=len(lengths))
