"""The whole preparation of a corpus, on made-up documents."""

import random

import numpy as np
import sentencepiece

import corpus_pipeline
from quotaflow.llm.sentencepiece_ids import model_file

WORDS = "the house stands by river where children play and old man reads his paper every morning while rain falls".split()
SECRET = "AKIA" + "Z9" * 8  # made up for the test


def test_each_stage_takes_effect(spark, scratch):
    random.seed(5)
    good = {i: " ".join(random.choices(WORDS, k=60)) + "." for i in range(300)}
    good[7] += f" The key is {SECRET} today."
    bad = {i: " | ".join(random.choices(WORDS, k=40)).upper() for i in range(300, 450)}
    copies = {i: good[i - 1000] for i in range(1000, 1040)}
    texts = good | bad | copies
    docs = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i not in bad)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == set(good)  # rejected documents and copies are gone, all others are there
    assert SECRET not in got[7].text and got[7].text.startswith(good[7][:100])
    assert all(got[i].text == text for i, text in good.items() if i != 7)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file())
    for row in got.values():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == model.encode(row.text, add_bos=True, add_eos=True) and row.n_tokens == len(ids)
