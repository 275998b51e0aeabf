"""Secrets in texts, also behind nested encodings.

A text is scanned as it stands. Then a worklist unwraps what it holds: percent
escapes, Unicode escapes, base64 and compressed data. Every decoded layer is
scanned and unwrapped in turn until nothing new appears; layers seen before at
the same place are skipped, so a cycle ends.

Decoded bytes stay bytes: a layer has one character for each, so compressed
data inside other data is unwrapped too, and unreadable bytes around a secret
don't hide it. Each layer knows where its characters come from, and a secret is
reported at its place in the original text.
"""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.sources.tables import read_table

# Kind, pattern, the group whose length counts, its least length.
KINDS = (
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
ORDER = {kind: i for i, (kind, *_) in enumerate(KINDS)}
ASSIGN_HINT = re.compile(r"(?ai)passw|secret|token|api_?key")

# Escapes of an escape sign, however many, belong to the character at their end.
PERCENT = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
UNICODE = re.compile(r"\\(?:u005[Cc]|x5[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
# The shortest secret has 14 characters, which take 19 in base64. Long data is
# often wrapped into lines.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{19,}(?:\r?\n[A-Za-z0-9+/_-]+)*")
IN_BASE64 = re.compile(r"[/_\n-]")
STANDARD = str.maketrans("-_", "+/", "\r\n")
COMPRESSED = re.compile("\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")

#: Start and end in the original text of each character of a layer.
Places = tuple[np.ndarray, np.ndarray]
Layer = tuple[str, Places]


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets in one layer: kind, start, end."""
    for kind, pattern, group, least in KINDS:
        if kind == "assign" and not ASSIGN_HINT.search(text) or kind == "access" and "AKIA" not in text:
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                yield kind, m.start(), m.end()


def _unescaped(text: str, where: Places, pattern: re.Pattern) -> Iterator[Layer]:
    """The whole layer with its escapes replaced by a character each."""
    spans = np.array([m.span() for m in pattern.finditer(text)], np.int64)
    if not len(spans):
        return
    first, last = spans[:, 0], spans[:, 1] - 1
    ends = where[1].copy()
    ends[first] = ends[last]
    dropped = np.zeros(len(text) + 1, np.int64)
    dropped[first + 1] += 1
    dropped[last + 1] -= 1
    kept = np.cumsum(dropped)[:-1] == 0
    yield pattern.sub(lambda m: chr(int(m[m.lastindex], 16)), text), (where[0][kept], ends[kept])


def _decoded(text: str, where: Places) -> Iterator[Layer]:
    """What each run of base64 holds. A run may begin with other text, such as
    the folders of a URL, so it is read from each of its first four characters."""
    for m in BASE64.finditer(text):
        run = m[0].translate(STANDARD)
        at = np.arange(*m.span())
        if len(run) < len(m[0]):
            at = at[[c not in "\r\n" for c in m[0]]]
        for skip in range(4 if IN_BASE64.search(m[0]) else 1):
            size = len(run) - skip
            size -= size % 4 == 1
            data = binascii.a2b_base64(run[skip : skip + size] + "=" * (-size % 4))
            # Three bytes stand in four characters.
            char = skip + np.arange(len(data)) * 4 // 3
            yield data.decode("latin-1"), (where[0][at[char]], where[1][at[char + 1]])


def _inflated(text: str, where: Places) -> Iterator[Layer]:
    """What gzip and zlib data in the layer holds."""
    if not COMPRESSED.search(text):
        return
    data, done = memoryview(text.encode("latin-1", "replace")), 0
    for m in COMPRESSED.finditer(text):
        if m.start() < done:
            continue
        stream = zlib.decompressobj(47)
        try:
            inner = stream.decompress(data[m.start() :])
        except zlib.error:
            continue
        end = len(data) - len(stream.unused_data)
        if stream.eof:  # otherwise chance bytes may have passed for a beginning
            done = end
        if inner:
            place = where[0][m.start()], where[1][end - 1]
            yield inner.decode("latin-1"), tuple(np.broadcast_to(x, len(inner)) for x in place)


def unwrapped(text: str, where: Places | None = None) -> Iterator[Layer]:
    """The layers directly inside this one, which is the original by default."""
    if where is None:
        if "%" not in text and "\\" not in text and not BASE64.search(text):
            return
        where = np.arange(len(text)), np.arange(1, len(text) + 1)
    if "%" in text:
        yield from _unescaped(text, where, PERCENT)
    if "\\" in text:
        yield from _unescaped(text, where, UNICODE)
    yield from _decoded(text, where)
    yield from _inflated(text, where)


def secrets_in(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Secrets that stand in the text openly, and all of them, as start, end
    and kind in the order of start and kind."""

    def place(x: tuple[int, int, str]) -> tuple[int, int, int]:
        return x[0], ORDER[x[2]], x[1]

    base = sorted(((a, b, kind) for kind, a, b in matches(text)), key=place)
    found, seen, work = set(base), {(text, 0, len(text))}, list(unwrapped(text))
    while work:
        layer, where = work.pop()
        key = layer, int(where[0][0]), int(where[1][-1])
        if key in seen:
            continue
        seen.add(key)
        for kind, start, end in matches(layer):
            a, b = int(where[0][start]), int(where[1][end - 1])
            if (a, b, kind) not in found and not any(k == kind and x <= a and b <= y for x, y, k in found):
                found.add((a, b, kind))
        work += unwrapped(layer, where)
    return base, sorted(found, key=place)


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the number of open secrets of each kind
    (n_assign, n_access, n_hex), base_sha256 of their spans, spans of all
    secrets as kind:start:end (characters, end exclusive, comma-joined), and
    n_hidden, those found behind an encoding. Null texts hold none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(spans: list[tuple[int, int, str]]) -> str:
            return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)

        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                base, every = secrets_in(text or "")
                kinds = [x[2] for x in base]
                rows.append((*(kinds.count(k) for k in ORDER), sha256(joined(base).encode()).hexdigest(), joined(every), len(every) - len(base)))
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_hidden"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_hidden long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the documents table."""
    return secret_spans(read_table(spark, root, "documents"))
