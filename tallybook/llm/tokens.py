"""Byte-pair encoding of whole texts by forced boundaries, and decoding.

Merges build tokens of a vocabulary, so two neighbouring bytes that no token
holds side by side are never merged: the text can be cut between them. The
pieces are encoded independently and their tokens are put in a row. Pieces are
mostly words, so each is encoded once and then looked up.

A cut must not change how the tokenizer splits the text into words either. It
comes after a visible character (white space groups with what follows) and
never before an apostrophe (which can start a contraction).
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallybook.llm.text import blocks, texts_of
from tallybook.sources.tables import read_table

CACHED_PIECES = 300_000
TOKENIZER_FILE = "byte_bpe_50k.json"


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable
    characters of Latin-1 stand for themselves, the other bytes follow from
    code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes with the byte-level vocabulary of a tokenizer file."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec, byte = json.loads(definition), byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {i: bytes(byte[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
        known = vocabulary | {i: t.encode() for t, i in special.items()}
        self.token_bytes = [known.get(i, b"") for i in range(max(known) + 1)]
        self.special = re.compile(b"(" + b"|".join(re.escape(t.encode()) for t in special) + b")") if special else None
        joined = np.zeros((256, 256), bool)
        for t in vocabulary.values():
            joined[list(t[:-1]), list(t[1:])] = True
        joined[:, 0x80:0xC0] = True  # inside a character
        joined[:, ord("'")] = True
        self.cuts = ~joined
        self.pieces: dict[bytes, tuple[int, ...]] = {}

    def split(self, texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
        """The pieces of all texts in a row, and how many each text has."""
        parts, of, special = [], [], []
        for i, text in enumerate(texts):
            own = self.special.split(text) if self.special else [text]
            parts += own
            of += [i] * len(own)
            special += [n % 2 == 1 for n in range(len(own))]
        data = np.frombuffer(joined := b"".join(parts), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            left = data[:-1]
            # A visible character ends here: ASCII, or one whose first byte rules out white space.
            visible = (left > 0x20) & (left < 0x7F)
            visible[1:] |= (left[1:] >= 0x80) & (left[:-1] >= 0xC3) & (left[:-1] < 0xE0)
            visible[2:] |= (left[2:] >= 0x80) & (left[:-2] >= 0xE4) & (left[:-2] < 0xF0)
            cut[1:-1] = self.cuts[left, data[1:]] & visible
        for i in np.flatnonzero(special):
            cut[ends[i - 1] : ends[i]] = False
        cut[ends] = cut[0] = True
        at = np.flatnonzero(cut)
        pieces = pa.BinaryArray.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(joined)])
        text_ends = ends[np.searchsorted(of, np.arange(len(texts)), side="right") - 1]
        return pieces, np.diff(np.searchsorted(at, np.append(0, text_ends)))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each whole text."""
        if not texts:
            return []
        pieces, counts = self.split(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.pieces]
        if len(self.pieces) + len(new) > CACHED_PIECES:
            self.pieces, new = {}, distinct
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
        self.pieces.update(zip(new, (tuple(e.ids) for e in encoded), strict=True))
        # The distinct pieces' tokens in a row; each piece of a text picks its run from it.
        runs = [self.pieces[p] for p in distinct]
        tokens = np.fromiter(chain.from_iterable(runs), np.int32)
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        starts = np.cumsum(sizes) - sizes
        at = coded.indices.to_numpy()
        size = sizes[at]
        ends = np.cumsum(size)
        ids = tokens[np.repeat(starts[at] - ends + size, size) + np.arange(size.sum())]
        return np.split(ids, np.append(0, ends)[np.cumsum(counts)[:-1]])

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode(errors="replace")


_codecs: dict[str, Codec] = {}


def _codec(definition: str) -> Codec:
    """One codec for a Python worker, which keeps its pieces between batches."""
    if definition not in _codecs:
        _codecs.clear()
        _codecs[definition] = Codec(definition)
    return _codecs[definition]


def _definition(folder: str | None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The documents with ``tokens`` (array of int) and ``n_tokens`` added,
    replacing columns of these names. Null and empty texts have no tokens."""
    definition = _definition(folder)
    plain = docs.select(*[docs[c] for c in docs.columns if c not in ("tokens", "n_tokens")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            texts = texts_of(batch)
            for low, high in blocks(texts):
                part, ids = batch.slice(low, high - low), codec.encode(texts[low:high])
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                columns = [*part.columns, pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "tokens", "n_tokens"])

    schema = plain.limit(0).withColumns({"tokens": F.lit(None).cast("array<int>"), "n_tokens": F.lit(None).cast("long")}).schema
    return plain.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id and the text of its ``tokens``; null tokens give an empty text."""
    definition = _definition(folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "tokens").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the comma-joined ids) and
    decoded_sha256 (of the text decoded from them) for each document."""
    definition = _definition(folder)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            rows, texts = [], texts_of(batch)
            for low, high in blocks(texts):
                for ids in map(np.ndarray.tolist, codec.encode(texts[low:high])):
                    rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()))
            n, joined, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(joined, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of the documents table."""
    return round_trip_digests(read_table(spark, root, "documents"))
