"""Near-duplicate groups against plain Python over all pairs."""

import random

import numpy as np
import xxhash


from queuewise.llm.components import connected_components
from queuewise.llm.simhash import GrayIndex, fingerprint, gray_rank, link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = [w for w in text.lower().split(" ") if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint_matches_its_definition():
    rng = random.Random(3)
    for size in (0, 1, 2, 3, 4, 40):
        text = " ".join(rng.choices(["Aa", "b", "cé", "DD"], k=size))
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def close_codes(rng, groups=40, members=12):
    codes = set()
    for _ in range(groups):
        code = rng.getrandbits(64)
        for _ in range(members):
            code ^= 1 << rng.randrange(64)
            codes.add(code)
    return sorted(codes)


def test_index_finds_every_pair_within_the_radius():
    codes = np.array(close_codes(random.Random(4)), np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    found = {(int(q), int(n)) for a, b in GrayIndex(codes).search(codes, 2) for q, n in zip(a, b, strict=True)}
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 2
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True))


def test_links_connect_fingerprints_across_leaves(spark):
    codes = close_codes(random.Random(6), 25, 8)
    signed = [int(np.array(c, np.uint64).view(np.int64)) for c in codes]
    links = link_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long"), leaf_size=20)
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {c: found.get(c, c) for c in signed} == want


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(200, 201), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(101), 0), 200: 200, 201: 200}


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    found = [(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(odd_docs).collect()]
    assert len(found) == odd_docs.count()
    by_id = {k: (code, group) for k, code, group in found}
    assert by_id[0] == by_id[1] == by_id[2] == ("0" * 16, 0)
    assert by_id[3] == by_id[4] and by_id[4][1] == 3
    assert near_duplicates(odd_docs.limit(0)).count() == 0
