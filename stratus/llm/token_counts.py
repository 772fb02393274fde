"""Token counts of texts for a SentencePiece BPE model, without building the tokens.

Texts are cut into pre-tokens that no merge can cross: a run of blanks with
the characters up to the next blank or line end. The distinct new pre-tokens
of a batch are merged together on arrays, and a text's count is the sum over
its pre-tokens. A character outside the vocabulary counts one token for each
of its UTF-8 bytes.

NULL and empty texts have no tokens. Strings that look like special tokens are
ordinary text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .merging import MergeTable

BLANK = "▁"  # how the model writes a space
# Blank-only pieces grow from the left up to 16, so longer runs split there.
PRE_TOKEN = re.compile(f"{BLANK}{{16}}(?={BLANK})|{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")
CACHE_SIZE = 200_000
BATCH_CHARS = 500_000


class TokenCounter:
    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = [
            i
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        symbols = {model.id_to_piece(i): i for i in pieces}
        own = {c for c in symbols if len(c) == 1}
        for c in sorted({c for piece in symbols for c in piece} - own):
            symbols[c] = len(symbols) + model.get_piece_size()
        scores = {piece: model.get_score(i) for piece, i in symbols.items() if i < model.get_piece_size()}
        order = {s: rank for rank, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.table = MergeTable.build(symbols, {p: order[s] for p, s in scores.items() if len(p) > 1})
        # One entry per code point: its symbol, or the number of its bytes below zero.
        code = np.arange(0x110000)
        self.symbol = -(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        for c in own:
            self.symbol[ord(c)] = symbols[c]
        self.known: dict[str, int] = {}

    def learn(self, pre_tokens: list[str]) -> None:
        """Count the tokens of new pre-tokens, all together."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code = np.frombuffer("".join(pre_tokens).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, row = self.symbol[code], np.repeat(np.arange(len(lengths)), lengths)
        # Characters outside the vocabulary never merge: they cut their pre-token in parts.
        outside = symbols < 0
        counts = np.bincount(row[outside], -symbols[outside], minlength=len(lengths)).astype(np.int64)
        part = row + np.cumsum(outside)
        inside = ~outside
        if inside.any():
            part, row = part[inside], row[inside]
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            _, merged = self.table.merge(symbols[inside], np.diff(np.append(starts, len(part))))
            counts += np.bincount(row[starts], merged, minlength=len(lengths)).astype(np.int64)
        if len(self.known) > CACHE_SIZE:
            self.known.clear()
        self.known.update(zip(pre_tokens, counts.tolist(), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        split = [PRE_TOKEN.findall((BLANK + t).replace(" ", BLANK)) if t else [] for t in texts]
        used = set().union(*split)
        if len(self.known) > CACHE_SIZE:
            self.known.clear()
        if new := [t for t in used if t not in self.known]:
            self.learn(new)
        return [sum(map(self.known.__getitem__, tokens)) for tokens in split]


@lru_cache(maxsize=2)
def counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def portions(texts: pd.Series, limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The texts in order, NULL as empty, in lists of about ``limit`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of ``text`` for the SentencePiece model at ``model_file``.

    The file must be readable at this path on every machine.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(model_file)
        for texts in batches:
            yield pd.Series([n for part in portions(texts) for n in tokens.count(part)], dtype="int64")

    return count(text)


def with_token_counts(
    docs: DataFrame, model_file: str, text_column: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """``docs`` with the token count of every text in ``output``."""
    return docs.withColumn(output, token_count(F.col(text_column), model_file))
