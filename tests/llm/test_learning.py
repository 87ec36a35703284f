"""Quality and language models on held-out made-up texts, source mixing and vector search."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from quotaflow.llm import boosted_trees, neighbours
from quotaflow.llm.languages import best_path, fit_language_model, language
from quotaflow.llm.mixing import mix_sources, mixed_documents
from quotaflow.llm.neighbours import nearest
from quotaflow.llm.quality import fit_quality_model, keep_good, quality_score

ENGLISH = "the house stands by the river where children play and the old man reads his paper every morning".split()
GERMAN = "das haus steht am fluss wo die kinder spielen und der alte mann jeden morgen seine zeitung liest".split()


def sentence(words, n=30):
    return " ".join(random.choices(words, k=n)) + "."


def test_first_split_is_the_best_of_all_borders():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 3)).round(1)
    labels = (rows[:, 1] + rng.normal(0, 0.3, 300) > 0.4).astype(float)
    model = boosted_trees.fit(rows, labels, trees=1, depth=1, ridge=5.0)
    chance = labels.mean()

    def gain(feature, border):
        left = rows[:, feature] <= border
        return sum((labels[side] - chance).sum() ** 2 / (side.sum() * chance * (1 - chance) + 5.0) for side in (left, ~left))

    borders = [(f, b) for f in range(3) for b in np.unique(np.quantile(rows[:, f], np.linspace(0, 1, 65)[1:-1]))]
    assert math.isclose(gain(model.feature[0, 0], model.threshold[0, 0]), max(gain(*border) for border in borders))


def test_flat_trees_predict_as_a_walk_from_node_to_node():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(200, 4))
    model = boosted_trees.fit(rows, (rows[:, 0] * rows[:, 1] > 0).astype(float), trees=9, depth=3)
    for row, found in zip(rows, model.predict(rows)):
        total = model.base
        for tree in range(9):
            node = 0
            while node < 7:
                node = 2 * node + (1 if row[model.feature[tree, node]] <= model.threshold[tree, node] else 2)
            total += model.leaf[tree, node - 7]
        assert math.isclose(found, 1 / (1 + math.exp(-total)))


def test_quality_on_held_out_texts(spark, docs):
    random.seed(2)
    rows = [(i, sentence(ENGLISH) if i % 3 else " | ".join(random.choices(ENGLISH, k=30)).upper(), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality_model(table, table.where("doc_id < 300"))
    scored = table.where("doc_id >= 300").select("quality", quality_score("text", model).alias("s")).collect()
    assert all((r.s >= 0.3) == r.quality for r in scored)
    assert all(0 <= r.s <= 1 for r in docs.select(quality_score("text", model).alias("s")).collect())
    kept = keep_good(docs, table.limit(0).select("doc_id", "quality"))  # nothing learned, nothing rejected
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_viterbi_is_the_best_of_all_paths():
    rng = np.random.default_rng(4)
    scores = rng.normal(0, 2, (11, 3))
    starts, sizes = np.array([0, 4, 5]), np.array([4, 1, 6])
    labels = best_path(scores, starts, sizes, 1.5)
    for start, size in zip(starts, sizes):
        paths = np.array(np.meshgrid(*[range(3)] * size)).reshape(size, -1).T
        value = scores[np.arange(start, start + size), paths].sum(axis=1) - 1.5 * (np.diff(paths, axis=1) != 0).sum(axis=1)
        assert np.array_equal(labels[start : start + size], paths[value.argmax()])


def test_mixed_languages_are_told_apart(spark, docs):
    random.seed(6)
    rows = [(sentence(ENGLISH), "en") for _ in range(40)] + [(sentence(GERMAN), "de") for _ in range(40)] + [(None, "en"), ("x", None)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    mixed = spark.createDataFrame([(sentence(ENGLISH, 40) + " " + sentence(GERMAN, 20),)], "text string")
    found = mixed.select(language("text", model).alias("x")).first().x
    assert found.lang == "en" and [s.lang for s in found.spans] == ["en", "de"] and 0.5 < found.score < 0.9
    odd = {r.doc_id: r.x for r in docs.select("doc_id", language("text", model).alias("x")).collect()}
    assert [(odd[i].lang, odd[i].score, odd[i].spans) for i in (2, 3, 4)] == [("und", 0.0, [])] * 3
    assert odd[1].lang == "en"


def test_mix_meets_targets(spark, docs):
    random.seed(7)
    sizes = {"a": 20, "b": 300, "c": 300, "d": 80, None: 5}
    rows = [(i, " ".join(["w"] * random.randint(0, 30)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(table).select("doc.*", "size", "source_size", "target", "taken").toPandas()
    assert (mix["taken"] <= 3 * mix["size"]).all() and len(mix) == len(rows)
    by = mix.groupby("source", dropna=False).agg({"taken": "sum", "target": "max", "source_size": "max"})
    assert (abs(by["taken"] - by["target"]) <= 0.5 + 1e-6).all() and (by["target"] <= 3 * by["source_size"]).all()
    assert math.isclose(by["target"].sum(), mix["size"].sum())
    words = mixed_documents(table).select("source", F.size(F.split("text", " ")).alias("n")).groupBy("source").sum("n")
    assert {r[0]: r[1] for r in words.collect()} == {s if isinstance(s, str) else None: n for s, n in by["taken"].items() if n}
    assert mixed_documents(docs).columns == docs.columns and mixed_documents(docs.limit(0)).count() == 0


def test_nearest_vectors_with_copies_and_unusable_rows(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=8).round(3).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]  # a large group of copies
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [math.nan] * 8), (2003, [None] + [1.0] * 7), (2050, [math.inf] + [1.0] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    usable = [(i, np.array(v)) for i, v in rows if i < 2000]
    ids, vectors = np.array([i for i, _ in usable]), np.array([v / np.linalg.norm(v) for _, v in usable])
    hits = 0
    for query in ids[ids % 50 == 0]:
        score = vectors @ vectors[ids == query][0]
        score[ids == query] = -2
        best = np.lexsort((ids, -score.round(12)))[:5]
        mine = got[got.query_id == query].sort_values("rank")
        hits += len(set(mine.vec_id) & set(ids[best]))
        assert len(mine) == 5 and query not in set(mine.vec_id)
    assert hits >= 0.95 * 5 * (ids % 50 == 0).sum() and got.query_id.max() < 2000
    assert nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_shards_are_searched_together_in_a_few_jobs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 300, raising=False)
    monkeypatch.setattr(neighbours, "QUERIES", 7, raising=False)
    vectors = np.random.default_rng(4).normal(size=(1000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    spark.sparkContext.setJobGroup("few jobs", "nearest vectors")
    got = nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few jobs")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    score = vectors[::50] @ vectors.T
    score[np.arange(20), np.arange(0, 1000, 50)] = -2
    true = {(50 * q, int(i)) for q, row in enumerate(np.argsort(-score, axis=1)[:, :5]) for i in row}
    assert len(true & set(zip(got.query_id, got.vec_id))) >= 0.95 * len(true)
    assert 0 < len(jobs) <= 60


def test_search_widens_until_it_finds_the_neighbours(spark, monkeypatch):
    def without_links(vectors, members):
        nodes = neighbours.pack_vectors(vectors, members).checkpoint()
        return neighbours.Index(nodes, nodes.select("node", F.array("node").alias("linked")))

    monkeypatch.setattr(neighbours, "build_index", without_links)
    vectors = np.random.default_rng(3).normal(size=(1000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    score = vectors[::50] @ vectors.T
    score[np.arange(20), np.arange(0, 1000, 50)] = -2
    true = {(50 * q, int(i)) for q, row in enumerate(np.argsort(-score, axis=1)[:, :5]) for i in row}
    assert len(true & set(zip(got.query_id, got.vec_id))) >= 0.9 * len(true)
