"""Credentials in text: known shapes, and stretches of high character entropy."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotaflow.llm.spans import Span, findings, span_function
from quotaflow.llm.texts import read_table, text_function

ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
MIN_ASSIGNED = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
# A run that starts where no digit of it stands before gives each run once.
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# An equals sign parts a name from its value; at the end it is padding.
VALUE = re.compile(r"[^=]+=*")
# Character classes of encoded secrets, each with the least entropy in bits that
# a window of random characters of the class practically always has.
CLASSES = (
    ("hex", re.compile(r"[0-9a-fA-F]{20,}"), 2.9),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.6),
)
# Random without a secret: row ids, and digests in lock files at their exact length.
HARMLESS = re.compile(
    r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|md5[-_=](?:[0-9a-fA-F]{32}|[A-Za-z0-9+/_-]{22}(?:==)?)"
    r"|sha1[-_=](?:[0-9a-fA-F]{40}|[A-Za-z0-9+/_-]{27}=?)"
    r"|sha256[-_=](?:[0-9a-fA-F]{64}|[A-Za-z0-9+/_-]{43}=?)"
    r"|sha384[-_=](?:[0-9a-fA-F]{96}|[A-Za-z0-9+/_-]{64})"
    r"|sha512[-_=](?:[0-9a-fA-F]{128}|[A-Za-z0-9+/_-]{86}(?:==)?))(?![0-9A-Za-z+/_=-])"
)
# Words in names and paths; what stands between them is judged by itself.
WORDS = re.compile(
    r"(?<![A-Za-z0-9])(?:(?:[a-z]+[-_/]){3,}|(?:(?:[A-Z]?[a-z]{3,}+)++[0-9]{0,4}|[A-Z]{4,})(?![A-Za-z0-9]))"
)
PLACEHOLDER = re.compile(r"(?i:example|placeholder|changeme|dummy|0123456789|abcdefgh)")
# Random letters of both cases fall into short pieces if read as joined words; names such as
# ``readAllLines`` fall into long ones. So many pieces a character are random.
PIECES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
LEAST_PIECES = 0.28


def is_random(text: str, least: float, width: int = WINDOW) -> bool:
    """Whether ``text`` mixes its characters and some window of ``width`` has ``least`` bits of Shannon entropy.

    Mixed means that it has digits and letters, or else changes often between
    upper and lower case (``PIECES``). One character enters and one leaves the counts at each
    step, so the cost does not depend on the window's width.
    """
    digits, letters = sum(map(str.isdigit, text)), sum(map(str.isalpha, text))
    if (digits < 2 or letters < 2) and len(PIECES.findall(text)) < LEAST_PIECES * len(text):
        return False
    weigh = [0.0] + [n * math.log2(n) for n in range(1, width + 2)]
    most = (math.log2(width) - least) * width
    counts: dict[str, int] = {}
    total = 0.0
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += weigh[n + 1] - weigh[n]
        if end > width:
            old = text[end - width - 1]
            n = counts[old]
            counts[old] = n - 1
            total += weigh[n - 1] - weigh[n]
        if end >= width and total <= most:
            return True
    return False


def random_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value in ``text`` with a random stretch, whatever name or path is in front of it."""
    for candidate in CANDIDATE.finditer(text):
        for value in VALUE.finditer(candidate[0]):
            parts = [part for part in WORDS.split(value[0]) if not PLACEHOLDER.search(part)]
            if any(is_random(run, least) for _, members, least in CLASSES for part in parts for run in members.findall(part)):
                yield candidate.start() + value.start(), candidate.start() + value.end()


def blank(found: re.Match) -> str:
    return " " * len(found[0])


def find_secrets(text: str) -> list[Span]:
    """Secrets of a text by start, then kind; offsets count characters, the end is exclusive.

    ``assign``, ``access`` and ``hex`` are matches of known shapes. ``entropy``
    adds whole values with a random stretch outside those.
    """
    spans = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    parts, at = [], 0
    for start, end in sorted((start, end) for _, start, end in spans):
        parts += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    rest = HARMLESS.sub(blank, "".join([*parts, text[at:]]))
    spans += [("entropy", start, end) for start, end in random_values(rest)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column | str) -> Column:
    """Array of (kind, start, end) of each text; empty for null, empty and clean texts."""
    return span_function(find_secrets)(text)


def redact(text: str, spans: list[Span]) -> str:
    """Text with each secret replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted_text(text: Column | str) -> Column:
    """Each text without its secrets; texts that hold none come back as they are, null as null."""

    def convert(texts: pa.Array) -> list[str]:
        return [redact(t, find_secrets(t)) for t in texts.to_pylist()]

    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), text_function(convert, StringType())(column))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those of known shape, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    return findings(docs.select("doc_id", secret_spans("text").alias("found")), BASE_KINDS)
