"""Searches over vectors and texts against brute force."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quotaflow.llm import hard_negatives, lexical_search
from quotaflow.llm.hard_negatives import mine
from quotaflow.llm.lexical_search import INDEX, search, write_index


def brute_force_negatives(rows, is_anchor):
    usable = [
        (i, label, [int(np.floor(256 * float(x))) for x in v])
        for i, label, v in rows
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    found = []
    for anchor, label, a in usable:
        if not is_anchor(anchor):
            continue
        scored = [(-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in usable if i != anchor and len(v) == len(a)]
        scored.sort()
        for ps, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps]
            found += [(anchor, positive, rank + 1, i, -ps, -s) for rank, (s, i, _) in enumerate(inside[:3])]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 12))
    rows = []
    for i in range(600):
        vector = centres[rng.integers(4)] + rng.normal(size=12) * 0.6
        rows.append((i, int(rng.integers(3)), [float(np.float32(x)) for x in vector / 4]))
    rows += [(600 + i, i % 3, rows[10][2]) for i in range(40)]  # many copies of one vector
    rows += [(700, None, rows[0][2]), (701, 1, None), (702, 1, [None] * 12), (703, 1, [float("nan")] * 12), (None, 1, rows[0][2])]
    rows += [(710, 1, [0.5, 0.25]), (720, 1, [0.5, 0.5]), (730, 2, [0.25, 0.3]), (740, 1, []), (750, 2, []), (760, 1, [])]
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("x"))
    got = sorted(tuple(r) for r in mine(vectors.repartition(3), F.col("vec_id") % 10 == 0).collect())
    assert got == brute_force_negatives(rows, lambda i: i % 10 == 0)
    assert any(r[0] == 710 for r in got) and any(r[0] == 740 for r in got)
    assert mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force_ranking(docs, items, count=20):
    def counted(text):
        return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    held = [(doc_id, counted(text)) for doc_id, text in docs]
    documents, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in held:
            m = 75 + 25 * c.total() * documents // total
            score = 0
            for term, repeats in counted(text).items():
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df[term] + 1)))
                score += repeats * weight * (10**9 * c[term] // (1000 * c[term] + 12 * m))
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        found += [(item_id, rank + 1, doc_id, -s) for rank, (s, _, doc_id) in enumerate(sorted(scored, key=lambda x: x[:2])[:count])]
    return found


def test_lexical_search_matches_brute_force(spark, docs, scratch, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéßЖ漢9", k=rng.randint(1, 4))) for _ in range(400)]
    common = [1 / (i + 1) for i in range(400)]

    def text(n):
        return " ".join(rng.choices(words, common, k=n))

    rows = [(r.doc_id, r.text) for r in docs.collect()]
    rows += [(100 + i, text(int(10 ** rng.uniform(0, 3)))) for i in range(700)]
    rows += [(1000 + i, rows[50][1].upper()) for i in range(60)]  # more copies than results
    items = [(i, rows[rng.randrange(9, 700)][1][:300]) for i in range(25)]
    items += [(30, None), (31, " .,"), (32, "Ünï, THE"), (None, "cat"), (33, "qqq"), (34, rows[50][1])]
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 40)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 2000)
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    write_index(table, f"{scratch}/index")
    index = spark.read.schema(INDEX).parquet(f"{scratch}/index")

    def in_order(found):
        return sorted(map(tuple, found), key=lambda r: (r[0] is None, r[0] or 0, r[1]))

    assert in_order(search(index, asked).collect()) == in_order(brute_force_ranking(rows, items))
    assert search(index, asked.limit(0)).count() == 0
    write_index(table.limit(0), f"{scratch}/empty")
    assert search(spark.read.schema(INDEX).parquet(f"{scratch}/empty"), asked).count() == 0


def test_index_has_small_row_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 10)
    monkeypatch.setattr(lexical_search, "ROW_GROUP_BYTES", 20_000, raising=False)
    texts = spark.range(400).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.hex(F.xxhash64("id", i)))).alias("text"))
    write_index(texts.coalesce(1), f"{scratch}/index")
    (file,) = [pq.ParquetFile(f) for f in Path(f"{scratch}/index").glob("*.parquet")]
    # 40 blocks of about 17 kB of text each, and the dictionary.
    assert file.metadata.num_rows == 41 and file.metadata.num_row_groups >= 20
