"""Language of documents and of the spans within them."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from quotaflow.llm.quality import bucket
from quotaflow.llm.texts import grouped, read_table, text_function

UNDETERMINED = "und"

# Unicode ranges of scripts; letters elsewhere belong to script 0.
SCRIPTS = [
    (0x0041, 0x024F),  # Latin
    (0x0370, 0x03FF),  # Greek
    (0x0400, 0x052F),  # Cyrillic
    (0x0530, 0x058F),  # Armenian
    (0x0590, 0x05FF),  # Hebrew
    (0x0600, 0x077F),  # Arabic
    (0x0900, 0x097F),  # Devanagari
    (0x0980, 0x09FF),  # Bengali
    (0x0B80, 0x0BFF),  # Tamil
    (0x0E00, 0x0E7F),  # Thai
    (0x10A0, 0x10FF),  # Georgian
    (0x1E00, 0x1EFF),  # Latin, more letters with marks
    (0x3040, 0x30FF),  # Kana
    (0x3400, 0x9FFF),  # Han
    (0xAC00, 0xD7AF),  # Hangul
]
# Trigrams of letters are counted in so many hashed cells.
CELLS = 1 << 16
# A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
# What a change of language between two words costs, in nats.
SWITCH_COST = 12.0
IMPOSSIBLE = -1e6

SPANS = ArrayType(
    StructType([StructField("lang", StringType()), StructField("start", LongType()), StructField("end", LongType())])
)
LANGUAGE = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("spans", SPANS)])


@functools.lru_cache(maxsize=1)
def letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower-case letter (0: not a letter) and its script."""
    points = np.arange(0x110000)
    lower = np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in points], np.uint32)
    script = np.zeros(len(points), np.uint8)
    for number, (first, last) in enumerate(SCRIPTS, 1):
        script[first : last + 1] = number
    return lower, script


@dataclass
class Words:
    """Runs of letters in a group of texts, and the trigram cell of each of their letters."""

    cells: np.ndarray  # of every letter
    first: np.ndarray  # index of each word's first letter
    size: np.ndarray  # letters of each word
    script: np.ndarray
    start: np.ndarray  # character of its text at which each word starts
    text: np.ndarray  # index of the text that holds each word


def split_words(texts: list[str]) -> Words:
    lower, script = letters()
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
    small = lower[codes]
    at = np.flatnonzero(small)
    cells = (small[at - 1] * np.uint32(0x9E3779B1) + small[at]) * np.uint32(0x85EBCA77)
    cells = ((cells ^ (cells >> np.uint32(15))) + small[at + 1]) * np.uint32(0xC2B2AE3D) >> np.uint32(16)
    first = np.flatnonzero(small[at - 1] == 0)
    where = at[first]
    text_start = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])[:-1]]).astype(np.int64)
    text = np.searchsorted(text_start, where, "right") - 1
    size = np.diff(np.append(first, len(at)))
    return Words(cells, first, size, script[codes[where]], where - text_start[text], text)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram cells and candidate languages of each script."""

    langs: list[str]
    log_chance: np.ndarray  # language, cell
    candidate: np.ndarray  # script, language

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-probability of each word in each language; impossible outside the candidates of its script."""
        scores = np.empty((len(words.first), len(self.langs)), np.float32)
        for i, chance in enumerate(self.log_chance):
            scores[:, i] = np.add.reduceat(chance[words.cells], words.first)
        narrowed = self.candidate[words.script]
        return np.where(narrowed | ~narrowed.any(axis=1, keepdims=True), scores, np.float32(IMPOSSIBLE))


def best_path(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, switch_cost: float) -> np.ndarray:
    """Viterbi labels: for each sequence the states of the highest sum of scores less the cost of switches.

    Sequence ``i`` has the rows from ``starts[i]`` on, ``sizes[i]`` of them. All
    sequences advance together, longest first, so that those still running are
    always the leading ones.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
    stays = np.ones(scores.shape, bool)
    came_from = np.zeros(len(scores), np.int32)
    value = np.zeros((len(starts), scores.shape[1]))
    for step, n in enumerate(running):
        at, now = starts[:n] + step, value[:n]
        if step:
            came_from[at] = now.argmax(axis=1)
            switched = now.max(axis=1, keepdims=True) - switch_cost
            stays[at] = now >= switched
            now = np.maximum(now, switched)
        value[:n] = now + scores[at]
    label = np.zeros(len(scores), np.int32)
    state = value.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = starts[:n] + step
        label[at] = state[:n]
        state[:n] = np.where(stays[at, state[:n]], state[:n], came_from[at])
    return label


def label_texts(texts: list[str], model: LanguageModel) -> tuple[list, list, list]:
    """Main language, its share of the letters, and the spans of each text."""
    lang, score, spans = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    words = split_words(texts)
    if not len(words.first) or not model.langs:
        return lang, score, spans
    found, starts, sizes = np.unique(words.text, return_index=True, return_counts=True)
    label = best_path(model.word_scores(words), starts, sizes, SWITCH_COST)
    share = np.zeros((len(texts), len(model.langs)))
    np.add.at(share, (words.text, label), words.size)
    share /= np.maximum(1, share.sum(axis=1, keepdims=True))
    for i in found:
        best = int(share[i].argmax())
        lang[i], score[i] = model.langs[best], float(share[i, best])
    turns = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(label, prepend=-1))
    last = np.append(turns[1:], len(label)) - 1
    ends = words.start[last] + words.size[last]
    for i, k, start, end in zip(words.text[turns], label[turns], words.start[turns], ends):
        spans[i].append({"lang": model.langs[k], "start": int(start), "end": int(end)})
    return lang, score, spans


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count letter trigrams and scripts for each ``lang`` over all rows of (text, lang) that have both.

    Each task adds its rows up before they are shuffled. The driver gets one
    row for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                for texts in grouped(batch.column(0).filter(pa.array(langs == lang))):
                    words = split_words(texts.to_pylist())
                    cells = np.bincount(words.cells, minlength=CELLS)
                    scripts = np.bincount(words.script, words.size, len(SCRIPTS) + 1).astype(np.int64)
                    totals[lang] = totals.get(lang, 0) + np.concatenate([cells, scripts])
        for lang, counts in totals.items():
            cell = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cell), pa.string()), pa.array(cell), pa.array(counts[cell])], ["lang", "cell", "n"]
            )

    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counted = known.mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    # One row for each language, which the driver gets in columns.
    packed = counted.groupBy("lang").agg(F.collect_list(F.struct("cell", "n")).alias("counts")).orderBy("lang").toArrow()
    langs = packed.column("lang").to_pylist()
    counts = np.zeros((len(langs), CELLS + len(SCRIPTS) + 1))
    for row, pairs in zip(counts, packed.column("counts")):
        row[pairs.values.field("cell").to_numpy()] = pairs.values.field("n").to_numpy()
    cells, scripts = counts[:, :CELLS] + 0.1, counts[:, CELLS:]
    chance = np.log(cells / cells.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(langs, chance, (scripts >= SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)).T & (scripts.T > 0))


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of each text's main language, its share of the letters (0 to 1), and the spans by language.

    A text that is null or has no letter is ``und`` with score 0 and no spans.
    """
    return text_function(lambda texts: label_texts(texts.to_pylist(), model), LANGUAGE)(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its language and score; a third of the ids is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = bucket("doc_id", 3) == 1
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.size("found.spans").alias("n_spans"),
    )
