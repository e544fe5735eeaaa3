"""Finding e-mail and IP addresses, card and phone numbers, also where they are disguised.

Plain identifiers are found in the text as it stands. Then transducers rewrite disguises and remember
which source characters each new character stands for: look-alike letters and digits of other
alphabets, invisible characters, digits spelled as words, and "at" and "dot" in place of signs.
Identifiers found in the rewritten text are mapped back, and added unless a plain one covers them.

Spans count code points, end exclusive. Null and empty texts have none. Repeated rows are searched
alike; empty tables give empty results; other columns are not read.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other alphabets that look like Latin ones.
LOOKALIKES = dict(
    zip(
        "АВЕКМНОРСТУХІЈЅавеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινοορυ",
        "ABEKMHOPCTYXIJSaBeopcyxijsdhqwABEZHIKMNOPTYXaivoopu",
    )
)
#: Invisible characters that split a word without showing.
INVISIBLE = "­​‌‍⁠﻿"
#: Digits as words, from zero to nine, in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
# White space is taken whole and from its first character only, so long runs of it cost no more than other text.
_AT = r"(?:(?<!\s)\s*+[(\[{<]\s*+(?:at|@)\s*+[)\]}>]\s*+|(?<!\s)\s++at\s++)"
_DOT = r"(?:(?<!\s)\s*+[(\[{<]\s*+(?:dot|\.)\s*+[)\]}>]\s*+|(?<!\s)\s++dot\s++)"
_SPELLED = r"(?<![^\W\d_])(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + r")(?![^\W\d_])"
_NUMBER = re.compile(rf"[0-9]++|{_SPELLED}", re.IGNORECASE)
#: Numbers in a row, in digits or spelled.
_NUMBERS = re.compile(
    rf"(?:\b(?P<plus>plus )(?={_SPELLED}))?(?:(?<![0-9])[0-9]++|{_SPELLED})(?:(?:{_DOT}|[ ,.-]{{0,2}})(?:[0-9]++|{_SPELLED}))+", re.IGNORECASE
)
_BRACKET = re.compile(r"[(\[{<]")
_DOTTED = re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])")
_SIGN = re.compile(rf"@|{_AT}", re.IGNORECASE)
_HOST = re.compile(rf"[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)+", re.IGNORECASE)
_HIDDEN_DOT = re.compile(_DOT, re.IGNORECASE)
#: A disguised dot of a name, which ends where the rest of the name begins.
_DOT_BEFORE = re.compile(rf"(?<=[A-Za-z0-9_%+-]){_DOT}\Z", re.IGNORECASE)
_DOT_CHARS = 16
#: Every disguised address has one of these: a sign in brackets, "dot", or "at" before a dotted domain.
_HINT = re.compile(r"[(\[{<]\s*(?:at|@|dot|\.)\s*[)\]}>]|\sdot\s|\sat\s+[a-z0-9-]+\.[a-z0-9-]", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            done = domain.end()
            yield begin, done
        at = text.find("@", max(done, at + 1))


def find(text: str) -> list[tuple[str, int, int]]:
    """Plain identifiers as (kind, start, end), by kind and place."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


class Rewritten:
    """A text with the source span that each of its characters stands for."""

    def __init__(self, text: str, starts: list[int] | range, ends: list[int] | range):
        self.text, self.starts, self.ends = text, starts, ends

    def replace(self, edits: list[tuple[int, int, str]]) -> Rewritten:
        """The text with (start, end, new text) put in, in order; new characters stand for the whole old span."""
        text, starts, ends, at = [], [], [], 0
        for begin, end, new in [*edits, (len(self.text), len(self.text), "")]:
            text += self.text[at:begin], new
            starts += self.starts[at:begin]
            ends += self.ends[at:begin]
            if new:
                starts += [self.starts[begin]] * len(new)
                ends += [self.ends[end - 1]] * len(new)
            at = end
        return Rewritten("".join(text), starts, ends)


def _plain_character(c: str) -> str:
    """What an unusual character looks like, if it passes for an ASCII one; else itself."""
    if c in INVISIBLE:
        return ""
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    digit = unicodedata.digit(c, None) if unicodedata.category(c) == "Nd" else None
    if digit is not None:
        return str(digit)
    folded = unicodedata.normalize("NFKC", c) if "！" <= c <= "～" or "\U0001d400" <= c <= "\U0001d7ff" else c
    return folded if folded.isascii() else {"。": ".", "․": "."}.get(c, c)


_CHANGED: dict[str, str | None] = {}


def _characters(text: Rewritten) -> list[tuple[int, int, str]]:
    changed = {}
    for c in set(text.text):
        if not c.isascii():
            if c not in _CHANGED:
                _CHANGED[c] = None if (new := _plain_character(c)) == c else new
            if _CHANGED[c] is not None:
                changed[c] = _CHANGED[c]
    if not changed:
        return []
    return [(m.start(), m.end(), changed[m[0]]) for m in re.finditer("[" + "".join(changed) + "]", text.text)]


def _digits(text: Rewritten) -> list[tuple[int, int, str]]:
    """Spelled digits next to other digits become plain ones, and disguised dots between numbers become dots.

    What stands between two spelled digits goes, except for the dots of an IP address."""
    edits = []
    for row in _NUMBERS.finditer(text.text):
        if not any(map(str.isalpha, row[0])) and not _BRACKET.search(row[0]):
            continue
        numbers = list(_NUMBER.finditer(text.text, *row.span()))
        digits = [DIGIT_WORDS.get(n[0].lower(), n[0]) for n in numbers]
        between = []
        for a, b in zip(numbers, numbers[1:]):
            sign = text.text[a.end() : b.start()]
            if len(sign) > 2:
                sign = "."
            elif sign != "." and not a[0].isdecimal() and not b[0].isdecimal():
                sign = ""
            between.append(sign)
        if not _DOTTED.search("".join(map("".join, zip(digits, [*between, ""])))):
            for i, (a, b) in enumerate(zip(numbers, numbers[1:])):
                if b.start() - a.end() == 1 and not a[0].isdecimal() and not b[0].isdecimal():
                    between[i] = ""
        if row["plus"]:
            edits.append((*row.span("plus"), "+"))
        for number, digit, sign, after in zip(numbers, digits, [*between, ""], [*numbers[1:], None]):
            if digit != number[0]:
                edits.append((*number.span(), digit))
            if after and text.text[number.end() : after.start()] != sign:
                edits.append((number.end(), after.start(), sign))
    return edits


def _signs(text: Rewritten) -> list[tuple[int, int, str]]:
    """Disguised signs of e-mail addresses, found from each "at" outwards.

    A plain word before a plain " at " and a plain domain is no address: "look at example.com"."""
    edits, text, done = [], text.text, 0
    if not _HINT.search(text):
        return []
    for sign in _SIGN.finditer(text):
        host = _HOST.match(text, sign.end()) if sign.start() > done else None
        if not host or text[sign.start() - 1] not in _LOCAL:
            continue
        begin, dots = sign.start(), []
        while begin > done:
            if text[begin - 1] in _LOCAL:
                begin -= 1
            elif dot := _DOT_BEFORE.search(text, max(done, begin - _DOT_CHARS), begin):
                dots.append((*dot.span(), "."))
                begin = dot.start()
            else:
                break
        after = [(*dot.span(), ".") for dot in _HIDDEN_DOT.finditer(text, *host.span())]
        bare = sign[0].strip().isalpha() and not dots and not after
        if bare and text[begin : sign.start()].isalpha():
            continue
        edits += [*reversed(dots), *([(*sign.span(), "@")] if sign[0] != "@" else []), *after]
        done = host.end()
    return edits


def find_disguised(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that show only after rewriting, as (kind, start, end) in the source."""
    rewritten, edited = Rewritten(text, range(len(text)), range(1, len(text) + 1)), False
    for transducer in (_characters, _digits, _signs):
        if edits := transducer(rewritten):
            rewritten, edited = rewritten.replace(edits), True
    if not edited:
        return []
    return [(kind, rewritten.starts[a], rewritten.ends[b - 1]) for kind, a, b in find(rewritten.text)]


def listed(spans: list[tuple[str, int, int]]) -> str:
    """Spans as kind:start:end, by start, then kind, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, plain identifiers of each kind (n_email, n_ip, n_card, n_phone), the SHA-256 of
    their list, ``spans`` (the list with the disguised ones) and n_disguised."""
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {name: [] for name in (*KINDS, "sha", "spans", "more")}
            for text in batch.column(1):
                text = text.as_py() or ""
                plain = find(text)
                more = {
                    s for s in find_disguised(text)
                    if not any(s[0] == k and a <= s[1] and s[2] <= b for k, a, b in plain)
                }
                for name in KINDS:
                    out[name].append(sum(k == name for k, _, _ in plain))
                out["sha"].append(hashlib.sha256(listed(plain).encode()).hexdigest())
                out["spans"].append(listed([*plain, *more]))
                out["more"].append(len(more))
            names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out.values(), kinds)], names)

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(run, f"doc_id {kind}, {counts}, base_sha256 string, spans string, n_disguised long")
