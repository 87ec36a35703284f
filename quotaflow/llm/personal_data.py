"""Personal data in text, found by expanding anchors such as at-signs, digits and cue words."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from quotaflow.llm.spans import Span, findings, span_function
from quotaflow.llm.texts import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
LOGIN = re.compile(r"[^\s/?#@]+@[A-Za-z0-9.-]+")
# Words before account and identity numbers, in the languages of the corpus.
CUES = ("iban", "account", "konto", "compte", "cuenta", "ssn", "passport")
ACCOUNT = re.compile(r"(?:\x20?(?:no|nr|number))?[.:#\x20]{1,3}([A-Z]{0,2}[0-9](?:[\x20-]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
# Characters of an international account number in each country that has them.
IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        item.split(":")
        for item in (
            "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV"
            " 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG"
            " 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV"
            " 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU"
        ).split()
    )
    for country in countries.split(",")
}


@functools.lru_cache(maxsize=1)
def anchors():
    """Aho-Corasick automaton over all anchors; each hit gives the anchor itself."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789", *(form for c in CUES for form in (c, c.capitalize(), c.upper()))):
        found.add_word(anchor, anchor)
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_account(value: str) -> bool:
    """A valid international account number, or else six digits or more and nothing but digits."""
    plain = re.sub(r"[ -]", "", value)
    if plain[:2].isalpha() and len(plain) >= 15:
        return len(plain) == IBAN_LENGTHS.get(plain[:2], len(plain)) and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return plain.isdigit() and len(plain) >= 6


class Parsers:
    """Expands the anchors of one text, from left to right, into validated spans.

    ``free`` holds for each kind where its last match ended. Matches of a kind
    don't overlap, and one that fails its check isn't tried again from a later
    start.
    """

    def __init__(self, text: str):
        self.text = text
        self.free = dict.fromkeys(KINDS, 0)
        self.spans: list[Span] = []

    def _take(self, kind: str, start: int, end: int, valid: bool) -> None:
        self.free[kind] = end
        if valid:
            self.spans.append((kind, start, end))

    def at_sign(self, at: int) -> None:
        start = at
        while start > self.free["email"] and self.text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(self.text, at + 1)):
            self._take("email", start, domain.end(), True)

    def digit(self, at: int) -> None:
        if at >= self.free["ip"]:
            if found := ADDRESS.match(self.text, at):
                parts = [part.lstrip("0") for part in found.groups()]
                self._take("ip", at, found.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts))
            else:  # no address begins later in this run of digits either
                self.free["ip"] = DIGITS.match(self.text, at).end()
        if at >= self.free["card"] and (found := CARD.match(self.text, at)):
            digits = found[0].replace(" ", "").replace("-", "")
            self._take("card", at, found.end(), 13 <= len(digits) <= 19 and passes_luhn(digits))

    def plus(self, at: int) -> None:
        if at >= self.free["phone"] and (found := PHONE.match(self.text, at)):
            self._take("phone", at, found.end(), 9 <= sum(map(str.isdigit, found[0])) <= 15)

    def scheme(self, at: int) -> None:
        """A web address that carries a user name, and perhaps a password."""
        start = at
        while start and self.text[start - 1] in SCHEME:
            start -= 1
        while start < at and not self.text[start].isalpha():  # a scheme begins with a letter
            start += 1
        if start < at and (login := LOGIN.match(self.text, at + 3)):
            self._take("login", start, login.end(), True)

    def cue(self, start: int, end: int) -> None:
        if start and self.text[start - 1].isalpha():
            return
        found = ACCOUNT.match(self.text, end)
        if found and found.start(1) >= self.free["account"]:
            start, end = found.span(1)
            # Words or numbers in upper case may follow, so the longest valid part counts.
            ends = [end, *(at for at in range(end - 1, start, -1) if self.text[at] in " -")]
            valid = next((at for at in ends if is_account(self.text[start:at])), None)
            self._take("account", start, valid or end, valid is not None)


def find_personal_data(text: str) -> list[Span]:
    """Personal data of a text by kind, then start; offsets count characters, the end is exclusive."""
    parsers = Parsers(text)
    single: dict[str, Callable[[int], None]] = {"@": parsers.at_sign, "+": parsers.plus}
    single |= dict.fromkeys("0123456789", parsers.digit)
    for last, anchor in anchors().iter(text):
        if anchor in single:
            single[anchor](last)
        elif anchor == "://":
            parsers.scheme(last - 2)
        else:
            parsers.cue(last + 1 - len(anchor), last + 1)
    return sorted(parsers.spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data_spans(text: Column | str) -> Column:
    """Array of (kind, start, end) of each text; empty for null, empty and clean texts."""
    return span_function(find_personal_data)(text)


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: personal data by kind, a digest of the four common kinds, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    return findings(docs.select("doc_id", personal_data_spans("text").alias("found")), BASE_KINDS)
