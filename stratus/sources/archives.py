"""Station bundles (gzip-compressed tar) to member rows, landed files and lines.

A gzip stream cannot be split, so each bundle is unpacked by one task and
parallelism comes from the number of bundles; bundles are spread over tasks
before unpacking and members are emitted in small Arrow batches, so a task
holds a few members at a time, never a whole decompressed bundle.

A bundle is valid only if its whole content is a complete gzip stream (no
truncation, checksum error or trailing bytes) holding a complete tar whose
end is marked by zero blocks. Python's streaming tar reader stops silently at a
corrupt header, so validity is checked in a first pass that tracks the last
non-zero byte of the decompressed stream: everything from the point where
the tar reader stopped must be zero padding.
"""

from __future__ import annotations

import hashlib
import io
import sys
import tarfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member_index", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)

UNPACKED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member_index", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("problem", T.StringType()),
    ]
)

# The unpacking functions run in Python workers; shipping this module by value
# lets them run where the package is not installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK = 1 << 20
_BLOCK = 512
_BATCH_BYTES = 16 << 20


class InvalidArchive(Exception):
    pass


_INVALID = (InvalidArchive, tarfile.TarError, EOFError, OSError)


class _GunzipReader(io.RawIOBase):
    """Strict streaming gunzip over a binary stream, a chunk at a time.

    Raises :class:`InvalidArchive` on a cut stream, checksum error or trailing
    bytes that are not another gzip member. Tracks the decompressed length and
    the position just past the last non-zero decompressed byte.
    """

    def __init__(self, source: BinaryIO):
        self._source = source
        self._d = zlib.decompressobj(wbits=31)
        self._buf = b""
        self.total = 0
        self.nonzero_end = 0
        self._done = False

    def readable(self) -> bool:
        return True

    def _fill(self) -> None:
        while not self._buf and not self._done:
            if self._d.eof:
                chunk = self._d.unused_data or self._source.read(_CHUNK)
                if not chunk:
                    self._done = True
                    return
                chunk += self._source.read(1) if len(chunk) == 1 else b""
                if chunk[:2] != b"\x1f\x8b":
                    raise InvalidArchive("trailing bytes after the gzip stream")
                self._d = zlib.decompressobj(wbits=31)
            else:
                chunk = self._d.unconsumed_tail or self._source.read(_CHUNK)
            try:
                out = self._d.decompress(chunk, _CHUNK)
            except zlib.error as e:
                raise InvalidArchive(f"gzip error: {e}") from e
            if not (chunk or out or self._d.eof):
                raise InvalidArchive("gzip stream cut short")
            self._note(out)
            self._buf = out

    def _note(self, out: bytes) -> None:
        stripped = out.rstrip(b"\x00")
        if stripped:
            self.nonzero_end = self.total + len(stripped)
        self.total += len(out)

    def readinto(self, b) -> int:
        self._fill()
        n = min(len(b), len(self._buf))
        b[:n] = self._buf[:n]
        self._buf = self._buf[n:]
        return n

    def drain(self) -> None:
        while True:
            self._buf = b""
            self._fill()
            if not self._buf:
                return


def iter_members(source: bytes | BinaryIO) -> Iterator[tuple[int, tarfile.TarInfo, bytes | None]]:
    """(index, info, bytes) for every member in stored order; bytes only for regular files.

    One member is held at a time. Only the end of a bundle shows whether it is
    complete: if not, :class:`InvalidArchive` or a tar or stream error follows
    the members.
    """
    raw = _GunzipReader(io.BytesIO(source) if isinstance(source, bytes) else source)
    tar = tarfile.open(fileobj=io.BufferedReader(raw, buffer_size=_CHUNK), mode="r|")
    for i, info in enumerate(tar):
        yield i, info, tar.extractfile(info).read() if info.isreg() else None
        tar.members = []  # the reader would keep every member's header
    end = tar.offset
    raw.drain()
    if raw.nonzero_end > end:
        raise InvalidArchive("corrupt tar header")
    if raw.total < end + 2 * _BLOCK:
        raise InvalidArchive("tar end marker missing")


def check_archive(data: bytes) -> str | None:
    """None when ``data`` is a complete, valid gzip tar; otherwise the reason."""
    try:
        for _ in iter_members(data):
            pass
    except _INVALID as e:
        return str(e) or type(e).__name__
    return None


def _verdicts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        reasons = [check_archive(c) for c in pdf["content"]]
        yield pd.DataFrame(
            {"path": pdf["path"], "valid": [r is None for r in reasons], "reason": reasons}
        )


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            if check_archive(content) is not None:
                continue
            rows: list[tuple] = []
            held = 0
            for i, info, body in iter_members(content):
                if body is None:
                    continue
                rows.append((path, i, info.name, len(body), body))
                held += len(body)
                if held >= _BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=MEMBER_SCHEMA.fieldNames())
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=MEMBER_SCHEMA.fieldNames())


def _opened(location: str) -> BinaryIO:
    """The file at a path or URI, as a stream."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(location)
    return system.open_input_stream(path, compression=None)


def _unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = UNPACKED_SCHEMA.fieldNames()
    for pdf in batches:
        for path, source in zip(pdf["path"], pdf["source"], strict=True):
            rows, held, problem = [], 0, None
            stream = _opened(source) if isinstance(source, str) else io.BytesIO(source)
            try:
                for i, info, body in iter_members(stream):
                    if body is not None:
                        rows.append((path, i, info.name, len(body), hashlib.sha256(body).hexdigest(), body, None))
                        held += len(body)
                    if held >= _BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            except _INVALID as e:
                problem = str(e) or type(e).__name__
            rows.append((path, -1, None, None, None, None, problem))
            yield pd.DataFrame(rows, columns=names)


def unpacked(bundles: DataFrame) -> DataFrame:
    """Every regular file of every bundle, each bundle read once and a member at a time.

    ``bundles`` has ``path`` and either ``content`` or ``location``, a path or
    URI that workers open themselves, so a bundle can be larger than their
    memory. The row with ``member_index`` -1 closes a bundle: its ``problem`` is
    NULL only if the bundle proved complete.
    """
    source = "location" if "location" in bundles.columns else "content"
    return _spread(bundles.select("path", F.col(source).alias("source"))).mapInPandas(_unpacked, UNPACKED_SCHEMA)


def _spread(bundles: DataFrame) -> DataFrame:
    """As many tasks as bundles: bundles are few and each is heavy."""
    return bundles.repartition(max(1, bundles.count()))


def archive_verdicts(bundles: DataFrame) -> DataFrame:
    """path, valid, reason for every bundle row (path, content)."""
    return _spread(bundles.select("path", "content")).mapInPandas(_verdicts, VERDICT_SCHEMA)


def extract_archives(bundles: DataFrame) -> DataFrame:
    """Every regular-file member of every valid bundle.

    archive, member_index (0-based among all members, directories and links
    counted), name (as stored), size and content. Invalid bundles give no rows.
    """
    return _spread(bundles.select("path", "content")).mapInPandas(_members, MEMBER_SCHEMA)


def rejected_archives(bundles: DataFrame) -> DataFrame:
    """path and length of every bundle that is not a complete, valid gzip tar."""
    bad = archive_verdicts(bundles).where(~F.col("valid")).select("path")
    return bundles.select("path", "length").join(bad, "path", "left_semi")


def select_members(members: DataFrame, suffix: str = ".dly", prefix: str = "station_files/") -> DataFrame:
    """Members whose stored name ends in ``suffix`` (case-sensitive), with their landing key."""
    base = F.substring_index(F.col("name"), "/", -1)
    return members.where(F.col("name").endswith(suffix)).withColumn("key", F.concat(F.lit(prefix), base))


def land_members(selected: DataFrame, bundles: DataFrame) -> DataFrame:
    """One row per key: the member that comes last wins.

    Columns: key, archive, member_index, member_name, size, content.

    Later bundles win (modification_time, then path), then later positions in
    the bundle. One row per key survives the aggregation, and ``max_by`` keeps
    only the winning member per key in each partial aggregate.
    """
    landed = bundles.select(F.col("path").alias("archive"), "modification_time")
    order = F.struct("modification_time", "archive", "member_index")
    win = F.max_by(F.struct("archive", "member_index", "name", "size", "content"), order)
    return (
        selected.join(landed, "archive")
        .groupBy("key")
        .agg(win.alias("w"))
        .select("key", "w.archive", "w.member_index", F.col("w.name").alias("member_name"), "w.size", "w.content")
    )


def landed_lines(landed: DataFrame) -> DataFrame:
    """Landed files as text lines: file_name (key after its last '/'), line_no, value."""
    from .tables import text_to_lines

    files = landed.select(
        F.substring_index(F.col("key"), "/", -1).alias("file_name"),
        F.col("content").cast("string").alias("text"),
    )
    return text_to_lines(files, "text")


def ingest_audit(landed: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row: landed files, empty ones, total bytes and rejected bundles."""
    files = landed.agg(
        F.count("*").alias("landed_files"),
        F.count_if(F.col("size") == 0).cast("long").alias("empty_files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_bytes"),
        F.lit(0).cast("long").alias("_k"),
    )
    bad = rejected.agg(F.count("*").alias("rejected_archives"), F.lit(0).cast("long").alias("_k"))
    return files.join(bad, "_k").drop("_k")
