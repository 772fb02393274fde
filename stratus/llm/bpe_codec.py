"""Byte-level BPE encoding and decoding with overlapping chunks.

The vocabulary is a rank file: one base64 token and its rank per line. A text
is first cut into pre-tokens by a pattern, then the bytes of each pre-token are
merged by rank. Pre-tokens depend only on the text from their start onwards,
so a long text is cut into overlapping chunks that different tasks pre-tokenise
and encode. Where two neighbouring chunks have a pre-token boundary in common,
they agree from there on, and their tokens are joined at that place. If a
pre-token is longer than the overlap, the text between the last and the next
sure boundary is encoded again in one piece.

Tokens are stored as packed little-endian unsigned 32-bit integers. NULL and
empty texts have no tokens. Special tokens are not recognised.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import text_of
from .merging import MergeTable
from .token_counts import portions

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern looks at most this many characters past the end of a match.
LOOK_AHEAD = 3
CHUNK = 1 << 16
OVERLAP = 1 << 10
CACHE_SIZE = 100_000


class Codec:
    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.split = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}

    @cached_property
    def table(self) -> MergeTable:
        return MergeTable.build(self.ranks, {t: r for t, r in self.ranks.items() if len(t) > 1})

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def learn(self, pre_tokens: list[str]) -> None:
        """Merge new pre-tokens, all together, and keep their packed ids."""
        raw = [t.encode("utf-8", "surrogatepass") for t in pre_tokens]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        ids, counts = self.table.merge(self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)], lengths)
        packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        self.known.update(
            (token, packed[start:end]) for token, start, end in zip(pre_tokens, [0, *ends], ends, strict=False)
        )

    def pieces(self, texts: list[str]) -> Iterator[tuple[list[str], list[bytes]]]:
        """For each text its pre-tokens and their packed ids."""
        split = [self.split.findall(t) for t in texts]
        if len(self.known) > CACHE_SIZE:
            self.known.clear()
        if new := [t for t in set().union(*split) if t not in self.known]:
            self.learn(new)
        for tokens in split:
            yield tokens, list(map(self.known.__getitem__, tokens))

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(ids) for _, ids in self.pieces(texts)]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def measured(self, texts: list[str]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """For each text the lengths of its pre-tokens and their packed ids."""
        for tokens, ids in self.pieces(texts):
            yield np.fromiter(map(len, tokens), np.int64, len(tokens)), ids

    def stitch(self, chunks: list[tuple[int, str, np.ndarray, list[bytes]]]) -> bytes:
        """Ids of a whole text from its chunks: begin, text, lengths of pre-tokens, their ids.

        Chunks without a common boundary become one text. It is encoded only when
        a chunk with boundaries follows, so a run without breaks isn't encoded anew
        with each chunk.
        """
        out: list[bytes] = []
        begin, text, lengths, ids = chunks[0]
        sure = 0  # a true boundary: all before it is in ``out``
        for next_begin, next_text, next_lengths, next_ids in chunks[1:]:
            if lengths is None and len(next_lengths) > 1:
                ((lengths, ids),) = self.measured([text])
            if lengths is not None:
                ends = begin + np.cumsum(np.append(0, lengths))
                trusted = ends[(ends >= sure) & (ends <= begin + len(text) - LOOK_AHEAD)]
                common = np.intersect1d(trusted, next_begin + np.cumsum(np.append(0, next_lengths)))
                last = max(trusted, default=sure) if len(common) == 0 else common[0]
                out += ids[np.searchsorted(ends, sure) : np.searchsorted(ends, last)]
                sure = last
                if len(common):
                    begin, text, lengths, ids = next_begin, next_text, next_lengths, next_ids
                    continue
            text = text[sure - begin :] + next_text[begin + len(text) - next_begin :]
            begin, lengths = sure, None
        if lengths is None:
            ((lengths, ids),) = self.measured([text])
        ends = begin + np.cumsum(np.append(0, lengths))
        return b"".join(out + ids[np.searchsorted(ends, sure) :])


@lru_cache(maxsize=2)
def codec(rank_file: str) -> Codec:
    return Codec(rank_file)


def encode(
    docs: DataFrame,
    rank_file: str,
    text_column: str = "text",
    output: str = "tokens",
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
    verify: bool = False,
) -> DataFrame:
    """``docs`` with the packed token ids of every text in ``output``.

    Texts of up to ``chunk`` characters are encoded where they lie. Longer ones
    are dealt out in chunks, so one huge document occupies many tasks.
    ``rank_file`` must be readable at this path on every machine. ``verify`` adds
    ``<output>_decoded_sha256``, the hash of the bytes that the ids decode to.
    """
    text = text_of(text_column)

    def checked(tokens: Codec, packed: list[bytes]) -> pd.DataFrame:
        hashes = [hashlib.sha256(tokens.decode(ids)).hexdigest() if verify else None for ids in packed]
        return pd.DataFrame({"ids": packed, "decoded": hashes}, dtype=object)

    @F.pandas_udf("ids binary, decoded string")
    def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = codec(rank_file)
        for texts in batches:
            yield checked(tokens, [ids for part in portions(texts) for ids in tokens.encode(part)])

    @F.pandas_udf("lengths binary, sizes binary, ids binary")
    def encode_chunks(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = codec(rank_file)
        for texts in batches:
            rows = [
                (lengths.tobytes(), np.array([len(i) for i in ids], np.int64).tobytes(), b"".join(ids))
                for part in portions(texts)
                for lengths, ids in tokens.measured(part)
            ]
            yield pd.DataFrame(rows, columns=["lengths", "sizes", "ids"])

    @F.pandas_udf("ids binary, decoded string")
    def join_chunks(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = codec(rank_file)
        for documents in batches:
            yield checked(tokens, [tokens.stitch([unpacked(c, chunk) for c in d]) for d in documents])

    short = docs.where(F.length(text) <= chunk).withColumn(output, encode_texts(F.col(text_column)))
    cut = F.transform(
        F.sequence(F.lit(0), F.length(text) - 1, F.lit(chunk)),
        lambda start: F.substring(text, start + 1, F.lit(chunk + overlap)),
    )
    chunks = (
        docs.where(F.length(text) > chunk)
        .select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row"), cut.alias("cut"))
        .select("key", "row", F.posexplode("cut"))
        .select("key", F.when(F.col("pos") == 0, F.col("row")).alias("row"), "pos", F.col("col").alias("chunk"))
        .repartition("key", "pos")
        .withColumn("encoded", encode_chunks("chunk"))
    )
    long = (
        chunks.groupBy("key")
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.sort_array(F.collect_list(F.struct("pos", "chunk", "encoded.*"))).alias("chunks"),
        )
        .select("row.*", join_chunks("chunks").alias(output))
    )
    both = short.unionByName(long)
    decoded_hash = {f"{output}_decoded_sha256": F.col(output)["decoded"]} if verify else {}
    return both.withColumns(decoded_hash | {output: F.col(output)["ids"]})


def unpacked(chunk: dict, step: int) -> tuple[int, str, np.ndarray, list[bytes]]:
    ends = np.cumsum(np.frombuffer(chunk["sizes"], np.int64)).tolist()
    ids = [chunk["ids"][a:b] for a, b in zip([0, *ends], ends, strict=False)]
    return chunk["pos"] * step, chunk["chunk"], np.frombuffer(chunk["lengths"], np.int64), ids


def decoded(tokens: Column, rank_file: str) -> Column:
    """The bytes that packed token ids stand for; NULL ids give no bytes."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(rank_file)
        for packed in batches:
            yield packed.map(lambda p: own.decode(p or b""))

    return decode(tokens)
