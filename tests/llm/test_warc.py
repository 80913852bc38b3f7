import io
import random

import pytest
import zstandard

from marketlens.llm import warc


@pytest.fixture(scope="module")
def pages(spark):
    # Made-up pages: equal, empty and NULL payloads, line ends in a url, a long page, a repeated row.
    rows = [(1, "http://a/", "<p>x</p>", "r"), (2, None, "<p>x</p>", "r"), (5, "http://b/\r\nX: 1", "<p>x</p>", "r"),
            (3, "u", None, "r"), (4, "u", "", "r"), (6, "u", "é\r\n\r\n" * 50_000, "r"), (7, "u", "\x00", "r"),
            (5, "http://b/", "<p>x</p>", "r"), (None, "u", "no id", "r"), (None, "u", "<p>x</p>", "r")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, record_type string")


def test_pages_come_back(pages, tmp_path):
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to, r.html)
           for r in warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()}
    assert got == {(1, 8, "revisit", 5, None), (2, 8, "revisit", 5, None), (5, 8, "response", None, "<p>x</p>"),
                   (3, 0, "revisit", 4, None), (4, 0, "response", None, ""),
                   (6, 300_000, "response", None, "é\r\n\r\n" * 50_000), (7, 1, "response", None, "\x00"),
                   (None, 5, "response", None, "no id"), (None, 8, "revisit", 5, None)}


def test_small_payloads_are_never_revisits(pages, tmp_path):
    rows = warc.read_archives(warc.write_archives(pages, str(tmp_path), min_revisit_bytes=9)).collect()
    assert len(rows) == 10 and {r.record_type for r in rows} == {"response"}


def test_no_pages(pages, tmp_path):
    assert warc.read_archives(warc.write_archives(pages.where("page_id < 0"), str(tmp_path))).count() == 0


@pytest.mark.parametrize("packed", [False, True])
def test_dictionary_frame_and_damage(packed):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdef", k=6)) for _ in range(300)]
    pages = [" ".join(rng.choices(words, k=200)).encode() for _ in range(400)]
    dictionary = zstandard.train_dictionary(4096, pages)
    writer = zstandard.ZstdCompressor(dict_data=dictionary)
    raw = dictionary.as_bytes()
    content = zstandard.ZstdCompressor().compress(raw) if packed else raw
    records = [warc.record(i, "u", p, None) for i, p in enumerate(pages[:20])]
    archive = b"".join([(0x184D2A5D).to_bytes(4, "little"), len(content).to_bytes(4, "little"), content,
                        *map(writer.compress, records)])
    assert list(warc.read_archive(io.BytesIO(archive))) == records
    assert warc.parse_record(records[3])[2] == pages[3]
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(archive[:-5])))
    for damaged in (records[3][:-9] + records[3][-8:], records[3].replace(pages[3][:3], b"???"), b"HTTP" + records[3]):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
