import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.token_files import (pack, read_shard, read_token_files, token_file_digests, unpack, write_shard,
                                        write_token_files)


@pytest.mark.parametrize("values", [[], [0], [0, 1, 255, 256, 65535, 65536, 2**32 - 1], list(range(0, 70000, 7))])
def test_packed_integers_come_back(values):
    control, data = pack(np.array(values, dtype=np.uint32))
    assert unpack(control, data, len(values)).tolist() == values
    assert len(control) == -(-len(values) // 4)
    assert len(data) == sum(0 if v == 0 else 1 if v < 256 else 2 if v < 65536 else 4 for v in values)


def test_cut_shard_is_refused(tmp_path):
    path = str(tmp_path / "x.tok")
    write_shard(path, [1, 2], [2, 3], np.arange(5))
    whole = (tmp_path / "x.tok").read_bytes()
    assert [x.tolist() for x in read_shard(path)] == [[1, 2], [2, 3], [0, 1, 2, 3, 4]]
    (tmp_path / "y.tok").write_bytes(whole[:-1])
    (tmp_path / "z.tok").write_bytes(b"?" + whole[1:])
    for name in "yz":
        with pytest.raises(ValueError):
            read_shard(str(tmp_path / f"{name}.tok"))


def test_documents_come_back_from_many_shards(odd_docs, tokenizer_path, tmp_path):
    library = Tokenizer.from_file(tokenizer_path)
    want, start = [], 0
    for row in sorted(odd_docs.collect(), key=lambda r: r.doc_id):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        want.append((row.doc_id, start, len(ids), ids))
        start += len(ids)
    folder = str(tmp_path / "tokens")
    shards = write_token_files(odd_docs, tokenizer_path, folder, shard_ids=1000)
    assert shards.count() > 2
    assert sorted(map(tuple, read_token_files(shards, folder).collect())) == want
    assert sorted(map(tuple, token_file_digests(shards, folder).collect())) == [
        (d, s, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for d, s, n, ids in want]


def test_documents_without_an_id_come_back_last(spark, tokenizer_path, tmp_path):
    rows = [(None, "one two three"), (2**62 + 1, "four"), (None, "five"), (-1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    folder = str(tmp_path / "tokens")
    shards = write_token_files(docs, tokenizer_path, folder)
    library = Tokenizer.from_file(tokenizer_path)
    got = sorted(read_token_files(shards, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [-1, 2**62 + 1, None, None]
    assert sorted(r.ids for r in got) == sorted(library.encode(t or "", add_special_tokens=False).ids + [1] for _, t in rows)
    assert [r.doc_id for r in token_file_digests(shards, folder).orderBy("start").collect()] == [r.doc_id for r in got]


def test_no_documents(no_docs, tokenizer_path, tmp_path):
    folder = str(tmp_path / "tokens")
    assert token_file_digests(write_token_files(no_docs, tokenizer_path, folder), folder).count() == 0
