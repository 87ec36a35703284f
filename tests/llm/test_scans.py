"""Secrets and personal data against plain patterns. All values are made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quotaflow.llm.personal_data import find_personal_data, passes_luhn, personal_data_spans
from quotaflow.llm.secret_scan import find_secrets, redacted_text, secret_spans

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(["Token", "secret", "=", ": ", '"', "abcdef", "x1", "AKIA", "AKIA" + "Z9" * 8, "0af" * 8, " ", "ſecret"])).map("".join))
def test_known_secrets_are_those_of_the_patterns(text):
    spans = [("assign", *m.span()) for m in re.finditer(ASSIGNMENT, text, re.A) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    assert {s for s in find_secrets(text) if s[0] != "entropy"} == set(spans)


@settings(deadline=None, max_examples=500)
@given(st.text(st.sampled_from("a@.-+ ()0123459"), max_size=60))
def test_personal_data_is_that_of_the_patterns(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    addresses = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    spans += [("ip", *m.span()) for m in addresses if all(int(part) <= 255 for part in m[0].split("."))]
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    spans += [("card", *m.span()) for m in cards if 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    spans += [("phone", *m.span()) for m in phones if 9 <= len(digits(m)) <= 15]
    assert {s for s in find_personal_data(text) if s[0] not in ("login", "account")} == set(spans)


def test_random_strings_are_secrets_and_allowed_ones_are_not():
    secret = "q7Zr2xK9vT4mWb8Lc1Nd6Ys3"
    assert find_secrets(f"see {secret} here") == [("entropy", 4, 28)]
    for harmless in ("3f2b8c1e-94d7-4a60-b1c5-7e90d2a8f613", "antidisestablishmentarianism", "z1" * 25_000):
        assert find_secrets(harmless) == []


def test_random_strings_are_covered_whole_with_few_digits_or_none():
    for secret in ("qZrXxKvTmWbLcNdYsHgP", "q7Zr2xK9vT4mWb8Lc1NdYsHgPfRjXkQwVtBz"):
        assert find_secrets(f"see {secret} here") == [("entropy", 4, 4 + len(secret))]


def test_names_and_paths_do_not_hide_the_secret_behind_them():
    secret = "q7Zr2xK9vT4mWb8Lc1Nd/Ys3HgPfRjXkQwVtBz5M"
    for before in ("aws_secret_access_key=", "example_access_key=", "https://hooks.test.com/services/T0/B0/", "AKIA" + "Z9" * 8 + "/"):
        text = before + secret
        assert any(s[2] == len(text) and s[1] <= len(before) for s in find_secrets(text))
    for harmless in ("id=3f2b8c1e-94d7-4a60-b1c5-7e90d2a8f613", "how-to-read-the-2024-report-in-10-steps", "src/main/java/org/SessionFactory2/Test10"):
        assert find_secrets(harmless) == []


def test_accounts_end_before_words_in_upper_case():
    for text, number in (
        ("IBAN DE89370400440532013000 BIC COBADEFFXXX", "DE89370400440532013000"),
        ("Account 12345678 USD", "12345678"),
        ("SSN 123-45-6789 DOB", "123-45-6789"),
    ):
        start = text.index(number)
        assert ("account", start, start + len(number)) in find_personal_data(text)


def test_accounts_and_logins_are_found_behind_their_cues():
    assert find_personal_data("IBAN: DE89 3704 0044 0532 0130 00.")[-1] == ("account", 6, 33)
    assert ("login", 0, 29) in find_personal_data("https://ana:pw@files.test.org/ now")
    scheme = "a-scheme-with-a-very-long-name"
    assert ("login", 2, 2 + len(scheme) + 15) in find_personal_data(f"1+{scheme}://ana@test.org")
    assert not any(s[0] == "login" for s in find_personal_data("12+://ana@test.org"))


def test_odd_documents_have_no_spans(docs):
    found = docs.select(secret_spans("text").alias("a"), personal_data_spans("text").alias("b"), redacted_text("text").alias("t"), "text")
    assert all((r.a, r.b, r.t) == ([], [], r.text) for r in found.collect())
    assert docs.limit(0).select(secret_spans("text")).collect() == []
