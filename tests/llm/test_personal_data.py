"""Personal data next to other capitals, digits and matches. All numbers are made up for the test."""

import random
import re
import time

from pricescope.llm.personal_data import personal_data


def test_neighbours_hide_nothing(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32 BIC ABCDEFGH": ["GB82 WEST 1234 5698 7654 32"],
        "GB82 WEST 1234 5698 7654 32 DE89 3704 0044 0532 0130 00 7": ["GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"],
        "GB82 WEST 1234 5698 7654 33 BIC": [],
        "SSN 123-45-6789, 234-56-7890": ["123-45-6789", "234-56-7890"],
        "SSN" + " " * 70 + "123-45-6789, 234-56-7890": [],
    }
    found = personal_data(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    got = {r.text: [r.text[s.start : s.end] for s in r.spans if s.kind in ("iban", "national_id")] for r in found}
    assert got == cases


def plainly(text):
    """Spans of the kinds that always count, by Python's own patterns."""
    def digits(m):
        return re.sub("[^0-9]", "", m)

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9](?:[\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), order, m.end(), name) for order, (name, pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text) if good(m[0])]
    return [f"{name}:{start}:{end}" for start, _, end, name in sorted(found)]


def test_same_as_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["a.b@c.example", "@", "x@y", ".org", "10.0.0.1", "1.2.3.4.5", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 123-4567", "+49", "é", " ", " ", "77", "-", "\n"]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(60))) for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.base] for r in personal_data(docs).collect()}
    assert got == {i: plainly(text) for i, text in texts.items()}


def test_very_many_matches_and_secrets(spark):
    many = "1.2.3.4 " * 60_000
    secret = "api key: 9f86d081884c7d659a2feaa0c55ad015 and 9f86d081884c7d659a2feaa0c55ad016" + " far" * 30 + " 9f86d081884c7d659a2feaa0c55ad017 token ordinarywordsofanylength"
    docs = spark.createDataFrame([(1, many), (2, secret)], "doc_id long, text string")
    began = time.monotonic()
    got = {r.doc_id: r.spans for r in personal_data(docs).collect()}
    assert time.monotonic() - began < 60
    assert [(s.start, s.end) for s in got[1]] == [(8 * i, 8 * i + 7) for i in range(60_000)]
    assert [(s.kind, secret[s.start : s.end][-2:]) for s in got[2]] == [("secret", "15"), ("secret", "16")]
