"""WARC archives in Zstandard frames with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary (raw, or
itself compressed), followed by one frame per record, so a reader can decode
any record on its own.  Pages whose payload occurs more than once are stored
once: the page with the largest id as a response, the others as revisits that
keep the response's headers and name it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import hashed_sample, stored, table
from marketlens.llm.files import new_file, open_file, write_bytes
from marketlens.session import new_run_dir

_DICTIONARY_FRAME = 0x184D2A5D
_FRAME = b"\x28\xb5\x2f\xfd"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"
#: Before the number of a record whose page has no id.
_WITHOUT_ID = "without-id:"
#: Pages the dictionary is trained on at most, bytes taken of each, and the dictionary's size.
DICTIONARY_PAGES, DICTIONARY_PAGE_BYTES, DICTIONARY_BYTES = 1_000, 16_384, 65_536
#: Compressed bytes after which a new archive is begun.
ARCHIVE_BYTES = 32_000_000
_LONGEST_HEADER = 1 << 20


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, upper case."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fields(first: str, fields: dict[str, str]) -> bytes:
    clean = (f"{k}: {' '.join(str(v).split())}" for k, v in fields.items())  # a value can't end its line
    return "\r\n".join([first, *clean, "", ""]).encode("utf-8", "replace")


def record(page_id: int | str, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names a page with the same payload."""
    http = _fields("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_RECORD}{page_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if url:
        fields["WARC-Target-URI"] = url
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_RECORD}{refers_to}>"}
    return _fields("WARC/1.1", fields | {"Content-Length": len(block)}) + block + b"\r\n\r\n"


def _parsed(head: bytes, first: str) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")
    if not lines[0].startswith(first):
        raise ValueError(f"a record starts with {lines[0][:40]!r}, not {first}")
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Record headers, HTTP headers and payload; an error if lengths or the digest don't hold."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _parsed(head, "WARC/1.")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} has {len(rest) - 4} bytes, not {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    http = _parsed(http, "HTTP/1.")
    if fields["warc-type"] == "response" and (
            len(payload) != int(http["content-length"])
            or fields["warc-payload-digest"] != f"sha1:{payload_digest(payload)}"):
        raise ValueError(f"the payload of record {fields.get('warc-record-id')} is damaged")
    return fields, http, payload


def read_archive(file) -> Iterator[bytes]:
    """The records of an archive, one decoded frame at a time."""
    start = file.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == _DICTIONARY_FRAME:
        content = file.read(size := struct.unpack("<I", start[4:])[0])
        if len(content) != size:
            raise ValueError("the dictionary frame is cut short")
        if content[:4] == _FRAME:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, start = zstandard.ZstdCompressionDict(content), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    rest = start
    while rest or (rest := file.read(1 << 20)):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := file.read(1 << 20)):
                raise ValueError("the last frame is cut short")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages; empty if there is too little to learn from."""
    sample = hashed_sample(pages.select("page_id", F.col("html")), "page_id", DICTIONARY_PAGES).limit(
        2 * DICTIONARY_PAGES).select(F.substring("html", 1, DICTIONARY_PAGE_BYTES).alias("html")).collect()
    texts = [(row["html"] or "").encode() for row in sample]
    if sum(map(len, texts)) < 16 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, [t for t in texts if t]).as_bytes()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)``; returns ``(path, records)``.

    The payload is the html in UTF-8; NULL html is an empty payload and a NULL
    url leaves the target out.  Among equal payloads of at least
    ``min_revisit_bytes`` bytes, the page with the largest id is the response.
    Rows that repeat that page's id are responses too.  The record of a row without
    a page_id says so and has a number of its own; no other record refers to it.
    """
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    shared = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages))
    keyed = pages.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    repeated = keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    planned = keyed.join(repeated, "digest", "left").select(
        F.coalesce("page_id", F.monotonically_increasing_id()).alias("page_id"), F.col("page_id").isNull().alias("without_id"),
        "url", "html", F.when(F.col("page_id").isNull() | (F.col("kept") != F.col("page_id")), F.col("kept")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        content = shared.value
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
        head = struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content if content else b""
        frames, size = [], 0

        def flush() -> pd.DataFrame:
            path = new_file(folder, ".warc.zst")
            write_bytes(path, [head, *frames])
            return pd.DataFrame({"path": [path], "records": [len(frames)]})

        for batch in batches:
            for page_id, lacks, url, html, refers_to in zip(
                    batch["page_id"], batch["without_id"], batch["url"], batch["html"], batch["refers_to"]):
                frames.append(writer.compress(
                    record(f"{_WITHOUT_ID}{page_id}" if lacks else page_id, url, html.encode(), None if pd.isna(refers_to) else int(refers_to))))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    frames, size = [], 0
        if frames:
            yield flush()

    return stored(planned.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of ``archives(path, records)``: ids, url, payload facts and the payload itself.

    ``page_id`` is NULL for pages without one; ``html`` is NULL for revisits; ``payload_bytes`` and ``payload_digest`` describe the full payload.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, count in zip(batch["path"], batch["records"]):
                rows, size, seen = [], 0, 0
                with open_file(path) as file:
                    for data in read_archive(file):
                        fields, http, payload = parse_record(data)
                        ids = [fields[k].strip("<>").removeprefix(_RECORD) if k in fields else None
                               for k in ("warc-record-id", "warc-refers-to")]
                        kind = fields["warc-type"]
                        rows.append((None if ids[0].startswith(_WITHOUT_ID) else int(ids[0]), fields.get("warc-target-uri"), int(http["content-length"]),
                                     fields["warc-payload-digest"].removeprefix("sha1:"), kind,
                                     ids[1] and int(ids[1]), payload.decode() if kind == "response" else None))
                        size, seen = size + len(data), seen + 1
                        if size >= ARCHIVE_BYTES:
                            yield _frame(rows)
                            rows, size = [], 0
                if seen != count:
                    raise ValueError(f"{path} has {seen} records, not {count}")
                yield _frame(rows)

    return archives.repartitionByRange(max(1, archives.count()), "path").mapInPandas(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, html string")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                                      "refers_to", "html"])
    # From the rows, as a column with gaps would pass through floats and round large ids.
    return out.assign(page_id=pd.array([r[0] for r in rows], "Int64"), refers_to=pd.array([r[5] for r in rows], "Int64"))


def pages_through_archives(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to archives and report each page's record as read back."""
    archives = write_archives(table(spark, location, "pages"), new_run_dir(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
