"""Yearly zip archives of gzip station files.

Spark has no zip reader, so the expansion runs in two Arrow-batched
Python steps around a shuffle:

1. ``archive_entries``: each task opens the archives of its rows and emits
   one row per zip entry, with the entry's gzip bytes.  Only one archive is
   held in memory at a time.
2. ``expand_members``: the entries are spread over tasks by member, and
   each task decompresses its members and emits their lines, so the work
   of one large archive is shared by many tasks.

Everything downstream of the lines is ordinary DataFrame work.
"""

from __future__ import annotations

import gzip
import io
import sys
import zipfile
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The batch functions below run in Python workers; ship this module's code
# with them so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = ("path string, entry string, stored_bytes bigint, kind string, "
                "zip_ok boolean, data binary")
MEMBER_SCHEMA = ("path string, member string, kind string, line_no int, value string, "
                 "is_status boolean, readable boolean, n_lines bigint")

LINE_BATCH = 20_000


def entry_kind(name: str) -> str:
    if name.endswith("/"):
        return "folder"
    if name.endswith(".gz"):
        return "gzip"
    return "other"


CHUNK_BYTES = 64 * 1024 * 1024
ENTRY_COLUMNS = ["path", "entry", "stored_bytes", "kind", "zip_ok", "data"]


def _entries(batches):
    for pdf in batches:
        out, held = [], 0
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                zf = zipfile.ZipFile(io.BytesIO(content))
                infos = zf.infolist()
            except (zipfile.BadZipFile, OSError, ValueError):
                out.append((path, None, None, "other", False, None))
                continue
            for info in infos:
                kind = entry_kind(info.filename)
                data, ok = None, None
                if kind == "gzip":
                    try:
                        data, ok = zf.read(info), True
                    except (zipfile.BadZipFile, OSError, EOFError, zlib.error, ValueError):
                        ok = False
                out.append((path, info.filename, int(info.compress_size), kind, ok, data))
                held += len(data) if data is not None else 0
                if held >= CHUNK_BYTES:
                    yield pd.DataFrame(out, columns=ENTRY_COLUMNS)
                    out, held = [], 0
        if out:
            yield pd.DataFrame(out, columns=ENTRY_COLUMNS)


def archive_entries(archives: DataFrame) -> DataFrame:
    """One row per zip entry of every archive: path, entry name, compressed
    size, kind ('gzip', 'folder' or 'other') and, for gzip entries, the
    member's bytes (``zip_ok`` false when the zip layer is damaged)."""
    return archives.select("path", "content").mapInPandas(_entries, ENTRY_SCHEMA)


def split_lines(text: str) -> list[str]:
    """Lines split at line feeds; one carriage return right before a line
    feed is dropped, and a final line feed adds no empty line."""
    parts = text.split("\n")
    if parts[-1] == "":
        parts.pop()
    ends_with_feed = text.endswith("\n")
    out = []
    for i, part in enumerate(parts):
        terminated = i < len(parts) - 1 or ends_with_feed
        out.append(part[:-1] if terminated and part.endswith("\r") else part)
    return out


def _members(batches):
    cols = ["path", "member", "kind", "line_no", "value", "is_status", "readable", "n_lines"]
    for pdf in batches:
        for path, member, kind, ok, data in zip(*(pdf[c] for c in ("path", "entry", "kind", "zip_ok", "data"))):
            lines = None
            if ok and data is not None:
                try:
                    lines = split_lines(gzip.decompress(data).decode("utf-8", errors="replace"))
                except (OSError, EOFError, zlib.error):
                    lines = None
            status = (path, member, kind, None, None, True, lines is not None,
                      len(lines) if lines is not None else None)
            yield pd.DataFrame([status], columns=cols)
            if not lines:
                continue
            for start in range(0, len(lines), LINE_BATCH):
                chunk = lines[start:start + LINE_BATCH]
                yield pd.DataFrame({
                    "path": path, "member": member, "kind": kind,
                    "line_no": range(start + 1, start + 1 + len(chunk)), "value": chunk,
                    "is_status": False, "readable": None, "n_lines": None,
                }, columns=cols)


def expand_members(entries: DataFrame) -> DataFrame:
    """Lines of every gzip member plus one status row per entry telling
    whether it decompressed and how many lines it holds."""
    spread = entries.repartition(F.xxhash64("path", "entry"))
    return spread.select("path", "entry", "kind", "zip_ok", "data").mapInPandas(_members, MEMBER_SCHEMA)


def member_year(member) -> F.Column:
    return F.substring_index(member, "/", 1).try_cast("int")


def lines_and_skipped(expanded: DataFrame) -> DataFrame:
    """The lines of all members (``table`` is ``lines``: member, year, line_no,
    value) and the entries that give none because they are not gzip members, are
    folders or fail to decompress (``skipped``: entry and reason)."""
    status, member = F.col("is_status"), F.col("member")
    reason = F.when(F.col("kind") == "gzip", "damaged").otherwise(F.col("kind"))
    return expanded.where(~status | ~F.col("readable")).select(
        F.when(status, "skipped").otherwise("lines").alias("table"), "path",
        F.when(~status, member).alias("member"), F.when(~status, member_year(member)).alias("year"),
        "line_no", "value", F.when(status, member).alias("entry"), F.when(status, reason).alias("reason"))


def inventory(entries: DataFrame, expanded: DataFrame) -> DataFrame:
    """Every entry with its compressed size, kind, readability and line
    count."""
    status = expanded.where(F.col("is_status") & (F.col("kind") == "gzip")).select(
        "path", F.col("member").alias("entry"), "readable", "n_lines")
    return (entries.select("path", "entry", "stored_bytes", "kind")
            .join(status, ["path", "entry"], "left")
            .select("path", "entry", "stored_bytes", "kind",
                    F.when(F.col("kind") == "gzip", F.coalesce("readable", F.lit(False)))
                    .alias("readable"),
                    F.when(F.col("readable"), F.col("n_lines")).alias("n_lines")))
