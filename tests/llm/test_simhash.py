import random

import numpy as np
import xxhash
from odd_rows import ROWS, odd_documents
from weftgraph.llm import simhash
from weftgraph.llm.components import connected_components


def roots_of(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_every_word_has_one_codeword_within_three_bits():
    words = np.arange(1 << 23, dtype=np.uint64)[::97]
    index = simhash.codeword_index(words)
    codewords = index << np.uint64(11)
    codewords ^= simhash._REMAINDER[index]
    assert (np.bitwise_count(words ^ codewords) <= 3).all()


def test_fingerprints_up_to_three_bits_apart_share_a_key():
    draw = np.random.default_rng(3)
    for _ in range(40):
        one = draw.integers(0, 2**63, 200, dtype=np.uint64) * np.uint64(2)
        other = one.copy()
        for _ in range(3):
            other ^= np.uint64(1) << draw.integers(0, 64, 200, dtype=np.uint64)
        keys = [set(zip(*(x.tolist() for x in simhash.fuzzy_keys(prints)))) for prints in (one, other)]
        assert {at for at, _ in keys[0] & keys[1]} == set(range(200))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "A b c d e b c d".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b"A b\tc d  e\nb c d") == expected
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", 42)


def test_links_give_the_groups_of_all_pairs_also_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(200)} | {0}
    for centre in (0, draw.getrandbits(64)):
        for _ in range(150):
            prints.add(centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))))
    signed = [p - (1 << 64) * (p >> 63) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print bigint")).collect()
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 3 for a, b in links)
    assert roots_of(signed, links) == roots_of(signed, close)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 499)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == roots_of({n for link in links[:-2] for n in link} | {499, 500}, links)


def test_odd_rows(spark):
    docs = odd_documents(spark, "print", "component_id")
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    group = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert group == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 4, 4, 6, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()
