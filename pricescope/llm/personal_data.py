"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Everything runs in Spark's own functions. A pattern cuts the text into the gaps
between its matches; the running length of gaps and matches gives the position
of each match. Patterns use possessive repeats and never start inside a run
that has failed before, so their cost stays linear in very long runs of letters
or digits.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_CHARS = 60
# Matches of a text that are placed together.
SLICE = 256
_SPANS = "array<struct<start:int,end:int,match:string,before:string>>"


# Characters of an account number (IBAN) by the country code it starts with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_parts(match: Column) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def _card_number(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _iban(match: Column) -> Column:
    """The account number, read as a number with A = 10 to Z = 35 and its first four characters last, is 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    values = F.transform(F.filter(moved, lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(values, F.lit(0), lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``score`` is that of a confirmed match; one of ``context``'s words shortly
    before it adds 0.4. Matches of ``base`` kinds always count.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    base: bool = True


KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.9, r"mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _small_parts, 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card_number, 0.6, r"card|visa|mastercard|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.6, r"phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", _iban, 0.8, r"iban|account|bank", False),
    Kind(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3, r"\bssn\b|social security|national id|tax id", False,
    ),
    Kind(
        "secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+", lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"),
        0.3, r"token|secret|passw|api.?key|access.?key|private.?key|bearer", False,
    ),
]


def _spans(order: int, kind: Kind) -> Column:
    """Confirmed matches of a kind with their positions in characters, the end exclusive."""
    matches = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))
    empty = F.array().cast(_SPANS)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        before = F.right(F.concat(state["tail"], F.right(pair["gap"], F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))
        tail = F.right(F.concat(before, F.right(pair["match"], F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"), before.alias("before"))
        return F.struct(end.alias("at"), tail.alias("tail"), F.concat(state["found"], F.array(span)).alias("found"))

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split("text", kind.pattern, -1), F.lit(1), F.size(found))
        pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        return F.transform(F.array(pairs), folded)[0]

    def folded(pairs: Column) -> Column:
        """Spans of all pairs. Each step copies the spans found so far, so they are gathered slice by slice."""
        begins = F.sequence(F.lit(1), F.size(pairs), F.lit(SLICE))
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(f"array<{_SPANS}>").alias("found"))
        return F.flatten(F.aggregate(begins, start, lambda state, begin: sliced(state, F.slice(pairs, begin, F.lit(SLICE))), lambda state: state["found"]))

    def sliced(state: Column, pairs: Column) -> Column:
        begun = F.struct(state["at"].alias("at"), state["tail"].alias("tail"), empty.alias("found"))

        def added(own: Column) -> Column:
            return F.struct(own["at"].alias("at"), own["tail"].alias("tail"), F.concat(state["found"], F.array(own["found"])).alias("found"))

        return F.aggregate(pairs, begun, step, added)

    def scored(span: Column) -> Column:
        near = span["before"].rlike(f"(?i){kind.context}")
        score = F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0)
        return F.struct(
            span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"), F.lit(kind.name).alias("kind"),
            F.least(score, F.lit(1.0)).alias("score"), F.lit(kind.base).alias("base"),
        )

    # Binding the matches once keeps Spark from searching the text again for each use.
    found = F.transform(F.array(matches), lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(empty))[0]
    return F.transform(F.filter(found, lambda s: kind.confirmed(s["match"])), scored)


def personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Find personal data in each row of ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id``, ``text`` and ``spans``: an array of ``start, order, end,
    kind, score, base`` in the order of their starts. Positions count
    characters. A null or empty text has no spans. Input rows are returned one
    by one, so repeated ids and null ids stay as they are.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kinds = [_spans(order, kind) for order, kind in enumerate(KINDS)]
    counted = F.filter(F.concat(*kinds), lambda s: s["base"] | (s["score"] >= min_score))
    return texts.select("doc_id", "text", F.sort_array(counted).alias("spans"))


def redacted(found: DataFrame) -> DataFrame:
    """Replace every span that :func:`personal_data` found by its kind in square brackets.

    Returns ``doc_id`` and ``text``. Spans that overlap an earlier one are
    replaced together with it.
    """
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.col("text").substr(state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        done = F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], gap, F.lit("["), span["kind"], F.lit("]")))
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    text = F.aggregate("spans", state, step, lambda s: F.concat(s["done"], F.col("text").substr(s["at"] + 1, F.length("text"))))
    return found.select("doc_id", text.alias("text"))
