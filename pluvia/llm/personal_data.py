"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of an account number, without spaces, by its country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|CR|HR|LI|LV",
    22: "BG|BH|DE|GB|GE|IE|ME|RS|VA", 23: "AE|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD", 28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
ACCOUNT = "(?:" + "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in ACCOUNT_LENGTHS.items()) + ")(?![A-Za-z0-9])"

# Kinds in the order of their reports. A pattern starts where the last match ended or outside a run of its own
# characters, so a long run is read once; possessive repeats keep it from being read again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9]){8,}+",
    # Only the start, so that a number behind a look-alike is found too.
    "iban": rf"(?<![A-Za-z0-9])(?={ACCOUNT})[A-Z]{{2}}[0-9]{{2}}",
    "ssn": r"(?<![A-Za-z0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])",
}
BASE = ("email", "ip", "card", "phone")
# A character that every match of the kind contains: texts without it are not searched.
SIGNS = {"email": "@", "ip": ".", "phone": "+", "ssn": "-"}
# Score of a confirmed span without any context.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
# Words that, close to a span, make the kind likelier or less likely.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write to|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|client|login)\b",
    "card": r"(?i)\b(?:card|credit|debit|visa|mastercard|amex|payment|tarjeta|carte|karte)\b",
    "phone": r"(?i)\b(?:phone|call|tel|mobile|fax|whatsapp|telefon|tel[eé]fono)\b",
    "iban": r"(?i)\b(?:iban|bank|account|transfer|konto|cuenta|compte)\b",
    "ssn": r"(?i)\b(?:ssn|social security|taxpayer|insurance)\b",
}
AGAINST = r"(?i)\b(?:example|sample|version|order|invoice|isbn|part no|serial)\b"
WINDOW = 40
# Texts are looked up in pieces of so many characters, and matches placed in groups of so many, to stay linear in both.
PIECE = 256
SPAN = "struct<start:int,end:int,match:string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The results of ``step(result before, item)`` for all items in turn.

    An array is copied when it grows, so results gather in groups, which are joined at the end.
    """

    def groups(all_items: Column) -> Column:
        def group(done: Column, i: Column) -> Column:
            grown = F.aggregate(
                F.slice(all_items, i * PIECE + 1, F.lit(PIECE)), F.array(F.element_at(F.element_at(done, -1), -1)),
                lambda out, item: F.concat(out, F.array(step(F.element_at(out, -1), item))))
            return F.concat(done, F.array(grown))

        numbers = F.sequence(F.lit(0), F.floor(F.size(all_items) / PIECE).cast("int"))
        return F.aggregate(numbers, F.array(F.array(first)), group, lambda done: F.flatten(
            F.transform(F.slice(done, 2, F.size(done)), lambda g: F.slice(g, 2, PIECE))))

    return _bound(items, groups)


def _cut(pieces: Column, start: Column, length: Column) -> Column:
    """``length`` characters, at most ``PIECE``, from ``start`` on of the text that was cut into ``pieces``."""
    at = F.floor(start / PIECE).cast("int")
    both = F.concat(F.coalesce(F.get(pieces, at), F.lit("")), F.coalesce(F.get(pieces, at + 1), F.lit("")))
    return F.substring(both, start % PIECE + 1, length)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right is doubled."""
    figures = F.split(F.reverse(digits), "")
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def _mod97(match: Column) -> Column:
    """Whether an account number passes the mod-97 check: first four characters last, letters as 10 to 35."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(acc: Column, c: Column) -> Column:
        value = F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (acc * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _confirmed(kind: str, m: Column) -> Column:
    if kind == "ip":
        octet = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        # A part of zeros only is used up by the leading zeros.
        part = f"(?:{octet}|0+)"
        return m.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(m)).between(13, 19), _luhn(_digits(m))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(m)).between(9, 15)
    if kind == "ssn":
        return ~m.rlike("^(?:000|666|9..)|-00-|-0000$")
    return F.lit(True)


def _whole_accounts(starts: Column, pieces: Column) -> Column:
    """The valid account numbers that begin at ``starts``; of overlapping ones the first counts."""

    def whole(s: Column) -> Column:
        match = F.regexp_extract(_cut(pieces, s["start"], F.lit(2 * max(ACCOUNT_LENGTHS))), f"^{ACCOUNT}", 0)
        return F.struct(s["start"].alias("start"), (s["start"] + F.length(match)).alias("end"), match.alias("match"))

    def free(last: Column, s: Column) -> Column:
        # A number that overlaps the last one is passed over: it stands for that one's end, without a match.
        passed = F.struct(last["start"].alias("start"), last["end"].alias("end"), F.lit("").alias("match"))
        return F.when(s["start"] >= last["end"], s).otherwise(passed).cast(SPAN)

    valid = F.filter(F.transform(starts, whole), lambda s: _mod97(s["match"]))
    return F.filter(_running(valid, _no_span(), free), lambda s: s["match"] != "")


def _no_span() -> Column:
    return F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("match")).cast(SPAN)


def _spans(kind: str) -> Column:
    """The confirmed spans of one kind: gaps between matches and the matches' lengths give the offsets."""
    text = F.col("text")
    gaps = F.split(text, PATTERNS[kind], -1)

    def place(last: Column, pair: Column) -> Column:
        begin = last["end"] + F.length(pair["gap"])
        return F.struct(begin.alias("start"), (begin + F.length(pair["match"])).alias("end"), pair["match"].alias("match")).cast(SPAN)

    def scored(pieces: Column, s: Column) -> Column:
        left = F.greatest(s["start"] - WINDOW, F.lit(0))
        near = F.concat(_cut(pieces, left, s["start"] - left), F.lit(" "), _cut(pieces, s["end"], F.lit(WINDOW)))
        score = F.lit(BASE_SCORE[kind]) + F.when(near.rlike(CONTEXT[kind]), 0.3).otherwise(0.0) - F.when(near.rlike(AGAINST), 0.2).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        F.round(F.least(F.lit(1.0), F.greatest(F.lit(0.0), score)), 2).alias("score"))

    def found(matches: Column) -> Column:
        def among(pieces: Column) -> Column:
            pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
            placed = _running(pairs, _no_span(), place)
            if kind == "iban":
                placed = _whole_accounts(placed, pieces)
            return F.transform(F.filter(placed, lambda s: _confirmed(kind, s["match"])), lambda s: scored(pieces, s))

        pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
        return F.when(F.size(matches) > 0, _bound(pieces, among)).otherwise(none)

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    likely = text.contains(SIGNS[kind]) if kind in SIGNS else text.rlike("[0-9]")
    return F.when(likely, _bound(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), found)).otherwise(none)


def find_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """(doc_id, spans): array of (kind, start, end, score) in every whole text, in code points, end exclusive.

    Spans are ordered by kind as in ``PATTERNS`` and then by start; those of one kind never overlap. Emails, ip
    addresses, cards and phones that pass their checks always stay; account and social-security numbers need
    ``least_score`` after the words around them are weighed. A null or empty text has no spans. Each row is
    judged alone, so repeated rows give equal results.
    """
    clean = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kinds = [_spans(k) if k in BASE else F.filter(_spans(k), lambda s: s["score"] >= least_score) for k in PATTERNS]
    return clean.select("doc_id", F.concat(*kinds).alias("spans"))


def span_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        added = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.when(s["start"] >= acc["at"], F.struct(s["end"].alias("at"), added.alias("out"))).otherwise(acc)

    return F.aggregate(ordered, begin, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
