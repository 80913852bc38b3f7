"""Binary token files: frequency-ranked ids in byte-aligned variable-length coding.

A shard holds the ids of a run of documents in ascending doc_id order::

    magic "MLTOK01\\n" | documents u8 | ids u8 | bytes of id data u8       (little endian)
    doc_id i8 * documents | number of ids u8 * documents
    control bytes: 2 bits per id, four ids to a byte, lowest bits first
    id data: each id's frequency rank in 0, 1, 2 or 4 bytes, as its control bits say

Documents without a doc_id have shards of their own, after the others: these start
with "MLTOK0N\\n" and have no doc_ids.

The most frequent id has rank 0 and takes no data byte, the next 255 take one.
Control bytes stand apart from the data, so a reader finds the length of every
id by a table lookup and gathers all ids at once, without a loop over them.
The rank table is stored once beside the shards.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import Remembered, stored, table
from marketlens.llm.files import new_file, open_file, write_bytes
from marketlens.llm.splitter import Splitter
from marketlens.session import new_run_dir

MAGIC = b"MLTOK01\n"
#: Starts a shard of documents that have no doc_id.
MAGIC_WITHOUT_IDS = b"MLTOK0N\n"
END_ID = 1
#: Ids in one shard at most, unless a single document has more.
SHARD_IDS = 8_000_000
#: Distinct pieces of text that a process remembers before it starts afresh: bounds memory, not results.
REMEMBERED = 1_000_000
#: Distinct words within those pieces, likewise.
REMEMBERED_WORDS = 500_000
_LENGTHS = np.array([0, 1, 2, 4], dtype=np.uint8)
_LENGTHS_OF_BYTE = _LENGTHS[(np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3]
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of non-negative 32-bit integers."""
    ranks = np.ascontiguousarray(ranks, dtype="<u4")
    codes = ((ranks > 0).astype(np.uint8) + (ranks > 0xFF) + (ranks > 0xFFFF))
    padded = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    padded[:len(ranks)] = codes
    quads = padded.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) < _LENGTHS[codes][:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that :func:`pack` wrote."""
    codes = (np.frombuffer(control, np.uint8)[:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).reshape(-1)[:count]
    lengths = _LENGTHS_OF_BYTE[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    if int(lengths.sum(dtype=np.int64)) != len(data):
        raise ValueError("control bytes and id data disagree")
    padded = np.frombuffer(data + b"\0\0\0\0", np.uint8)
    out = padded[starts].astype(np.uint32)
    for k in (1, 2, 3):
        out |= padded[starts + k].astype(np.uint32) << np.uint32(8 * k)
    return out & _MASKS[codes]


def write_shard(path: str, doc_ids: np.ndarray | None, sizes: np.ndarray, ranks: np.ndarray) -> int:
    """Write a shard; ``doc_ids`` is None if its documents have none."""
    control, data = pack(ranks)
    head = np.array([len(sizes), len(ranks), len(data)], dtype="<u8")
    magic, ids = (MAGIC_WITHOUT_IDS, b"") if doc_ids is None else (MAGIC, np.asarray(doc_ids, "<i8").tobytes())
    return write_bytes(path, [magic, head.tobytes(), ids,
                              np.asarray(sizes, "<u8").tobytes(), control, data])


def read_shard(path: str) -> tuple[np.ndarray | None, np.ndarray, np.ndarray]:
    """Document ids (None if the documents have none), their numbers of ids, and all ranks of a shard."""
    with open_file(path) as file:
        magic = file.read(len(MAGIC))
        if magic not in (MAGIC, MAGIC_WITHOUT_IDS):
            raise ValueError(f"{path} is not a token shard")
        docs, count, size = np.frombuffer(file.read(24), "<u8").tolist()
        doc_ids = np.frombuffer(file.read(8 * docs), "<i8") if magic == MAGIC else None
        sizes = np.frombuffer(file.read(8 * docs), "<u8").astype(np.int64)
        control = file.read(-(-count // 4))
        data = file.read(size)
    if len(data) != size or sizes.sum() != count:
        raise ValueError(f"{path} is cut short")
    return doc_ids, sizes, unpack(control, data, count)


class _Pieces:
    """Encodes texts piece by piece with the tokenizers library.

    The tokenizer drops white space, so no token crosses a blank or line feed
    and equal pieces have equal ids; each distinct piece is encoded once, and so is
    each word that pieces share, such as those with and without a comma.
    """

    def __init__(self, spec: str):
        self.splitter = Splitter(spec)
        self.model = self.splitter.rules.model
        self.words = Remembered(self._word_ids, REMEMBERED_WORDS)
        self.known = Remembered(self._ids, REMEMBERED)

    def _word_ids(self, word: str | int) -> bytes:
        return array("H", [word] if isinstance(word, int) else [t.id for t in self.model.tokenize(word)]).tobytes()

    def _ids(self, piece: str) -> bytes:
        return b"".join([self.words[part] for part in self.splitter.parts(piece)])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 16-bit integers."""
        return b"".join(map(self.known.__getitem__, (text or "").replace("\n", " ").split(" ")))


_ENCODERS: dict[str, _Pieces] = {}


def _encoder(spec: str) -> _Pieces:
    if spec not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec] = _Pieces(spec)
    return _ENCODERS[spec]


def _ids(packed: bytes) -> np.ndarray:
    """Ids from their two byte planes (all low bytes, then all high bytes), compressed."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(2, -1)
    return planes[0] | planes[1].astype(np.uint16) << 8


def encoded_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, without_id, n_tokens, ids binary)`` of every document, the end id appended.

    Where ``without_id`` holds, the document has no doc_id, and a number of its own stands there instead.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, end, packer = _encoder(spec.value), array("H", [end_id]).tobytes(), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                ids = [own.encode(t) + end for t in part["text"]]
                planes = [np.frombuffer(x, np.uint8).reshape(-1, 2).T.tobytes() for x in ids]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "without_id": part["without_id"].to_numpy(),
                                    "n_tokens": [len(x) // 2 for x in ids], "ids": [packer.compress(p) for p in planes]})

    return docs.select(F.coalesce("doc_id", F.monotonically_increasing_id()).alias("doc_id"),
                       F.col("doc_id").isNull().alias("without_id"), "text").mapInPandas(
        encode, "doc_id long, without_id boolean, n_tokens long, ids binary")


def id_ranks(encoded: DataFrame) -> np.ndarray:
    """The frequency rank of each of the 65,536 possible ids, over all documents; ties go to the smaller id."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 200):
                ids = np.concatenate([_ids(packed) for packed in batch["ids"].iloc[at:at + 200]])
                total += np.bincount(ids, minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = encoded.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    total = np.zeros(1 << 16, dtype=np.int64)
    for row in counts.collect():  # one row per id in use
        total[row["id"]] = row["n"]
    ranks = np.empty(1 << 16, dtype=np.uint32)
    ranks[np.argsort(-total, kind="stable")] = np.arange(1 << 16, dtype=np.uint32)
    return ranks


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID,
                      shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode every text of ``docs(doc_id, text)`` and write the ids to shards under ``folder``.

    Returns the shards as ``(shard, path, documents, n_tokens, start)``, in order of
    doc_id; ``start`` is the number of ids in earlier shards.  NULL and empty
    texts hold just the end id; rows without a doc_id come last, in shards of
    their own; rows that share a doc_id are written one after the other.  ``folder/ranks.bin`` holds
    the ids in order of frequency.  The vocabulary must fit 16 bits.
    """
    encoded = stored(encoded_documents(docs, tokenizer_path, end_id), "token-ids")
    ranks = id_ranks(encoded)
    write_bytes(f"{folder}/ranks.bin", [np.argsort(ranks).astype("<u4").tobytes()])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, int, np.ndarray]] = []
        size, without = 0, False

        def flush() -> pd.DataFrame:
            path = new_file(folder, ".tok")
            write_shard(path, None if without else [h[0] for h in held], [h[1] for h in held], np.concatenate([h[2] for h in held]))
            return pd.DataFrame({"without_id": [without], "first_id": [held[0][0]], "last_id": [held[-1][0]], "path": [path],
                                 "documents": [len(held)], "n_tokens": [size]})

        for batch in batches:
            for doc_id, lacks, n, packed in zip(batch["doc_id"], batch["without_id"], batch["n_tokens"], batch["ids"]):
                if held and (size + n > shard_ids or lacks != without):
                    yield flush()
                    held, size = [], 0
                without = lacks
                held.append((doc_id, n, shared.value[_ids(packed)]))
                size += n
        if held:
            yield flush()

    ordered = encoded.repartitionByRange("without_id", "doc_id").sortWithinPartitions("without_id", "doc_id")
    shards = stored(ordered.mapInPandas(
        write, "without_id boolean, first_id long, last_id long, path string, documents long, n_tokens long"), "token-shards")
    by_id = Window.orderBy("without_id", "first_id", "last_id", "path")  # one row per shard
    return shards.select(
        (F.row_number().over(by_id) - 1).alias("shard"), "path", "documents", "n_tokens",
        F.coalesce(F.sum("n_tokens").over(by_id.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids array<int>)`` of every document in the shards."""
    def read(path: str, start: int, ids: np.ndarray) -> Iterator[pd.DataFrame]:
        doc_ids, sizes, ranks = read_shard(path)
        ends = np.cumsum(sizes)
        values = ids[ranks].astype(np.int32)
        for at in range(0, len(sizes), 500):
            some = slice(at, at + 500)
            yield pd.DataFrame({"doc_id": None if doc_ids is None else doc_ids[some], "start": (start + ends - sizes)[some], "n_tokens": sizes[some],
                                "ids": [values[b - n:b] for b, n in zip(ends[some], sizes[some])]})
    return _from_shards(shards, folder, read, "doc_id long, start long, n_tokens long, ids array<int>")


def token_file_digests(shards: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from the shards."""
    def read(path: str, start: int, ids: np.ndarray) -> Iterator[pd.DataFrame]:
        doc_ids, sizes, ranks = read_shard(path)
        ends = np.cumsum(sizes)
        values = memoryview(ids[ranks].astype("<u4").tobytes())
        yield pd.DataFrame({"doc_id": doc_ids, "start": start + ends - sizes, "n_tokens": sizes,
                            "ids_crc32": [zlib.crc32(values[4 * (b - n):4 * b]) for b, n in zip(ends, sizes)]})
    return _from_shards(shards, folder, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _from_shards(shards: DataFrame, folder: str, read, schema: str) -> DataFrame:
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open_file(f"{folder}/ranks.bin") as file:
            ids = np.frombuffer(file.read(), "<u4")
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                yield from read(path, start, ids)
    # One row per shard: deal them out, so that tasks read different files.
    tasks = max(1, shards.count())
    return shards.select("path", "start").repartitionByRange(tasks, "path").mapInPandas(each, schema)


def token_files_round_trip(spark: SparkSession, location: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' token ids to binary shards and digest what is read back from them."""
    folder = new_run_dir(spark, "token-files")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_token_files(table(spark, location, "documents"), path, folder)
    return token_file_digests(shards, folder)
