"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# A failed match cannot succeed from a later digit of the same number, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# The look-ahead takes in the words after a number too, and leaves them for further matches.
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}(?=([0-9]{2}(?:\x20?[A-Z0-9]){11,30}))")
_IBAN_LENGTHS = {
    x[:2]: int(x[2:])
    for x in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
        "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
        "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
        "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 "
        "YE30"
    ).split()
}
_WORD_GOES_ON = re.compile("[A-Za-z0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

# Score of a confirmed span, and words that raise it when they stand just before the span.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.5}
_CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|credit|visa|payment", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto|cuenta|compte", re.I),
}
_CONTEXT_CHARS, _CONTEXT_SCORE = 40, 0.2
# Kinds that the patterns alone do not settle need this score.
_LEAST = {"iban": 0.5}


def passes_luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The check of an international bank account number, letters counting from 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, @ and a domain, found from the @ so that long words cost little."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain and at > end:
            low = at
            while low > end and _LOCAL_END.match(text[low - 1 : low]) and text[low - 1 : low] != "":
                low -= 1
            if low < at:
                yield low, domain.end()
                end = domain.end()
        at = text.find("@", at + 1)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers as long as their country has them; of other countries, the longest that passes the check."""
    done = 0
    for m in _IBAN.finditer(text):
        if m.start() < done:
            continue
        ends = [k + 1 for k in range(m.start(), m.end(1)) if text[k] != " "]
        length = _IBAN_LENGTHS.get(m[0])
        for end in ends[length - 1 : length] if length else ends[:13:-1]:
            if not _WORD_GOES_ON.match(text, end) and passes_mod_97(text[m.start() : end].replace(" ", "")):
                yield m.start(), end
                done = end
                break


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (in code points, exclusive) and score of each span, by start and kind."""
    found = []
    for kind, start, end in _proposed(text):
        near = _CONTEXT[kind].search(text, max(0, start - _CONTEXT_CHARS), start)
        score = min(1.0, _SCORES[kind] + (_CONTEXT_SCORE if near else 0))
        if score >= _LEAST.get(kind, 0):
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    out, done = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _find(texts: pa.Array) -> pa.Array:
    fields = ("kind", "start", "end", "score")
    rows = [[dict(zip(fields, s)) for s in find_spans(t.as_py() or "")] for t in texts]
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    return pa.array(rows, pa.list_(kinds))


def _redact(texts: pa.Array) -> pa.Array:
    return pa.array([None if t.as_py() is None else redact(t.as_py()) for t in texts], pa.string())


def private_spans(text: Column) -> Column:
    """All personal data in a text: kind, place and score of each span. A null or empty text has none."""
    return F.arrow_udf(_find, SPANS)(text)


def redacted(text: Column) -> Column:
    """The text without its personal data. Texts without any stay as they are, null included."""
    return F.arrow_udf(_redact, "string")(text)
