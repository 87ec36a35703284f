"""The source mix against a plain version that goes through the documents one by one."""

import re

from pyspark.sql import functions as F

from quotaflow.llm.mixing import mix_sources, mixed_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets of all sources: shares by weight, with the excess over ``most`` times a source's size dealt out again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = total - sum(most * sizes[s] for s in capped)
        rest = sum(weight[s] for s in order if s not in capped)
        target = {s: most * sizes[s] if s in capped else free * weight[s] / rest for s in order}
        above = {s for s in order if s not in capped and target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above


def test_sources_reach_their_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), ["a", "b", "c", "d", None][min(4, i % 11 // 2)], "made up") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, __text string")
    got = mix_sources(docs).select("doc.*", "size", "source_size", "target", "taken").collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(WORDS.findall(text))
    for source, target in plain_targets(sizes).items():
        mine = [r for r in got if r.source == source]
        assert all(r.source_size == sizes[source] and abs(r.target - target) < 1e-6 * target for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= 1
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)

    mixed = mixed_documents(docs)
    taken = {r.doc_id: r.taken for r in got if r.taken}
    words = mixed.groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n"))
    assert mixed.columns == docs.columns and {r.doc_id: r.n for r in words.collect()} == taken
    assert {r["__text"] for r in mixed.collect()} == {"made up"}
