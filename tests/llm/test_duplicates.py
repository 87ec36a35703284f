"""Near duplicates and fingerprints against brute force."""

import random

import numpy as np
import xxhash

from quotaflow.llm.components import connected_components
from quotaflow.llm.fingerprints import containment, sketch
from quotaflow.llm.simhash import drop_near_duplicates, duplicate_groups, near_links, simhash


def brute_groups(links, nodes):
    """Least node of each node's component."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in root}


def test_simhash_is_the_majority_of_shingle_hashes():
    words = "One two THREE four one two three four five".split()
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).lower(), seed=42).intdigest() for i in range(7)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 7)
    assert simhash("  One\ttwo THREE four one two three\nfour five ") == expected
    assert simhash("ab") == xxhash.xxh64("ab", seed=42).intdigest() and simhash(" \n") == 0


def test_tiles_find_every_link(spark):
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 1 << 63, 3000, np.uint64)
    near = bits[:1500] ^ (np.uint64(1) << rng.integers(0, 63, 1500).astype(np.uint64)) ^ np.uint64(3)
    chain = [(1 << k) - 1 for k in range(0, 60, 3)]  # each links only to the next one
    bits = np.unique(np.concatenate([bits, near, np.array(chain, np.uint64)]))
    links = [(int(a), int(b)) for a in bits for b in bits[np.bitwise_count(bits ^ a) <= 3] if a != b]
    expected = brute_groups(links, list(map(int, bits)))
    prints = spark.createDataFrame([(int(b.view(np.int64)),) for b in bits], "bits long")
    found = connected_components(near_links(prints, 3)).collect()
    unsigned = {r.node % (1 << 64): r.root for r in found}
    assert len(unsigned) == len(found)
    groups = {}
    for node in map(int, bits):
        groups.setdefault(unsigned.get(node, node), set()).add(expected[node])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(expected.values()))


def test_components_of_long_and_star_shaped_graphs(spark):
    random.seed(3)
    path = list(range(100, 160))
    random.shuffle(path)
    links = [*zip(path, path[1:]), *((7, n) for n in range(200, 400)), (9, 8), (8, 9), (5, 5)]
    expected = brute_groups(links, {n for link in links for n in link})
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {n: r for n, r in expected.items() if n != 5} and len(rows) == len(expected) - 1
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_documents_group_and_one_of_each_stays(docs):
    groups = {(r.doc_id, r.component_id) for r in duplicate_groups(docs).collect()}
    assert groups == {(1, 1), (8, 1), (2, 2), (3, 2), (4, 2), (5, 5), (6, 6), (None, None)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 6]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_sketches_estimate_containment(spark, docs):
    random.seed(1)
    words = [str(random.random()) for _ in range(6000)]
    whole, part, other = " ".join(words), " ".join(words[:1500]), " ".join(words[::-1])
    rows = spark.createDataFrame([(whole, part, other)], "a string, b string, c string").select(*[sketch(c).alias(c) for c in "abc"])
    near, far, same = rows.select(containment("a", "b"), containment("a", "c"), containment("a", "a")).first()
    assert near > 0.97 and far == 0 and same == 1
    sizes = [len(r[0]) for r in docs.select(sketch("text")).collect()]
    assert sizes[1:4] == [0, 0, 0] and min(sizes[:1] + sizes[4:]) >= 1
