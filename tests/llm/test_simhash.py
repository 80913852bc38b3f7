import random

import numpy as np
import pytest
import xxhash

from marketlens.llm.components import connected_components
from marketlens.llm.simhash import fingerprint, linked_fingerprints, near_duplicates


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in words).split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, linked):
    found = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_fingerprint_equals_the_plain_rule(odd_docs):
    for row in odd_docs.collect():
        assert fingerprint(row.text) == plain_fingerprint(row.text)


@pytest.mark.parametrize("max_bits,crowd", [(2, 32), (2, 1), (1, 32), (1, 1)])
def test_links_connect_what_brute_force_connects(spark, max_bits, crowd):
    rng = random.Random(7)
    values = set()
    for _ in range(12):  # families of close values, among them one larger than the crowd limit
        centre = rng.getrandbits(64)
        for _ in range(60 if not values else 8):
            values.add(centre ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randint(0, 3)))))
    signed = np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist()
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits
    edges = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits, crowd=crowd)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {v: found.get(v, v) for v in signed} == smallest_reachable(signed, near)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 50)] + [(100, 100 + i) for i in range(1, 300)] + [(7, 7), (3, 4), (4, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{100 + i: 100 for i in range(300)}}


def test_odd_texts_and_repeated_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    prints = {r.doc_id: r.fp & (1 << 64) - 1 for r in rows}
    want = smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(rows) == odd_docs.count() and {r.doc_id: r.component_id for r in rows} == want
    assert near_duplicates(no_docs).count() == 0
