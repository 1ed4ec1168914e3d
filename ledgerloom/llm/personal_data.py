"""Find personal data in texts, also where it is disguised.

Identifiers are first searched in the text as it is.  Then transducers rewrite the
disguises (look-alike letters, spelled digits, "at" and "dot") and remember for every
character they write which source characters it stands for.  What is found in the
rewritten text is mapped back to spans of the source.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import rolling
from ledgerloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# A match starts where a run of digits starts, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Cyrillic and Greek letters that look like Latin ones
LOOK_ALIKES = str.maketrans("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧνο",
                            "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXvo")
# full-width forms of the printable ASCII characters
LOOK_ALIKES |= {code + 0xFEE0: code for code in range(0x21, 0x7F)}
# Arabic and Persian digits
LOOK_ALIKES |= {base + digit: 0x30 + digit for base in (0x0660, 0x06F0) for digit in range(10)}
# characters that take no room
LOOK_ALIKES |= dict.fromkeys((0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))

# The digits 0 to 9 as words in English, German, French and Spanish
DIGIT_WORDS = {word: str(digit) for digit, words in enumerate((
    "zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
    "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho",
    "nine neun neuf nueve")) for word in words.split()}
DOT_WORDS = ("dot", "punkt", "point", "punto")
_NUMBER = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + r"|[0-9]+)"
_DOT = rf"(?:\s*[\[({{<]\s*(?:{'|'.join(DOT_WORDS)})\s*[\])}}>]\s*|\s+dot\s+|\.)"
SPELLED = re.compile(rf"(?:\bplus[ -]+)?\b{_NUMBER}(?:(?:{_DOT}|[ -]+){_NUMBER}\b)+", re.I)
SPELLED_PART = re.compile(rf"plus[ -]+|{_NUMBER}|{_DOT}|[ -]+", re.I)
DISGUISED_MAIL = re.compile(
    r"(?<=[A-Za-z0-9_%+-])(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+|\s*@\s*)"
    rf"[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+", re.I)
DOT = re.compile(_DOT, re.I)

# What a disguise cannot do without.  Most texts hold nothing of it and are not rewritten.
FOREIGN_HINT = re.compile("[\u00AD\u0370-\u03FF\u0400-\u052F\u0660-\u0669\u06F0-\u06F9\u200B-\u200D\u2060\uFEFF\uFF01-\uFF5E]")
SPACED_AT_HINT = re.compile(r"[\s\[({<]@|@[\s\])}>]")
DOT_HINT = re.compile(rf"[\s\[({{<](?:{'|'.join(DOT_WORDS)})[\s\])}}>]", re.I)
BRACKET_HINT = re.compile(r"[\[({<]\s*at\s*[\])}>]", re.I)


def _looks_disguised(text: str) -> bool:
    return bool(not text.isascii() and FOREIGN_HINT.search(text) or "@" in text and SPACED_AT_HINT.search(text)
                or ("dot" in (low := text.lower()) or "pun" in low or "point" in low) and (" at " in low or "@" in low) and DOT_HINT.search(low)
                or ("at]" in low or "at)" in low or "at}" in low or "at>" in low or "at " in low
                    and any(c in low for c in "[({<")) and BRACKET_HINT.search(low))


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, end, cuts = rolling.words_of(data, bounds, rolling.WORD_GAPS | rolling.ASCII_PUNCTUATION)
    return rolling.span_hashes(rolling.byte_values(rolling.LOWER_CASE[data], 9), start, end, 9), start, cuts


def _spells_numbers(texts: pa.Array) -> np.ndarray:
    """Which texts have two digit or dot words with nothing but numbers between them."""
    spelled = [*DIGIT_WORDS, *map(str.upper, DIGIT_WORDS), *DOT_WORDS]
    _, data, bounds = next(rolling.text_blocks(pa.array([" ".join(spelled)])))
    known = np.sort(_word_hashes(data, bounds)[0])
    out = []
    for _, data, bounds in rolling.text_blocks(texts):
        hashes, start, cuts = _word_hashes(data, bounds)
        at = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
        others = np.cumsum((data[start] < 0x30) | (data[start] > 0x39))      # words that are no numbers
        text = np.searchsorted(cuts, at, "right") - 1
        near = (others[at[1:]] - others[at[:-1]] == 1) & (text[1:] == text[:-1])
        out.append(np.bincount(text[1:][near], minlength=len(bounds) - 1) > 0)
    return np.concatenate(out) if out else np.zeros(0, bool)


def _luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of plain identifiers, by kind and start.

    Matches of one kind do not overlap; the leftmost counts, and one that fails its
    test (address parts, check digit, number of digits) is dropped without a retry.
    """
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    for match in IP.finditer(text) if "." in text else ():
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((3, *match.span()))
    return found


class Rewritten:
    """A text with the source span that each of its characters stands for."""

    def __init__(self, text: str):
        self.text, self.start, self.end = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, pattern: re.Pattern, pieces) -> None:
        """``pieces(match)`` yields (from, to, new text) for the parts of a match to rewrite."""
        text, start, end, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            for lo, hi, new in pieces(match):
                text += self.text[at:lo], new
                start += [*self.start[at:lo], *[self.start[lo]] * len(new)]
                end += [*self.end[at:lo], *[self.end[hi - 1]] * len(new)]
                at = hi
        if at:
            self.text = "".join(text) + self.text[at:]
            self.start, self.end = start + [*self.start[at:]], end + [*self.end[at:]]


def _plain_letters(match):
    new = match[0].translate(LOOK_ALIKES)
    if new != match[0]:
        yield *match.span(), new


def _plain_mail(match):
    domain = re.search(r"[A-Za-z0-9-]+(?:" + _DOT + r"[A-Za-z0-9-]+)+\Z", match[0].split("@")[-1].lstrip("])}> \t\r\n"), re.I)
    begin = match.end() - len(domain[0]) if domain else match.end()
    if "@" not in match[0]:
        begin = match.start() + re.match(r"\s*[\[({<]?\s*at\s*[\])}>]?\s*", match[0], re.I).end()
    dots = list(DOT.finditer(match.string, begin, match.end()))
    if not any(c in "@[({<" for c in match.string[match.start():begin]) and all(dot[0] == "." for dot in dots):
        return      # "look at example.com" is plain speech: a bare "at" needs a disguised dot
    yield match.start(), begin, "@"
    for dot in dots:
        yield *dot.span(), "."


def _plain_numbers(match):
    """Write a run of numbers with digits and dots.

    One word alone is no disguise: it may just follow a number.  Single digits are
    joined; a number of several digits keeps its distance from the next.
    """
    parts = [(p[0].lower(), match.start() + p.start(), match.start() + p.end()) for p in SPELLED_PART.finditer(match[0])]
    words = sum(any(c.isalpha() for c in part) for part, _, _ in parts)
    single = [part in DIGIT_WORDS or len(part) == 1 and part.isdigit() for part, _, _ in parts]
    spaced_digits = sum(single) >= 4 and not any(len(part) > 1 and part.isdigit() for part, _, _ in parts)
    if words < 2 and not spaced_digits:
        return
    for k, (part, lo, hi) in enumerate(parts):
        if part in DIGIT_WORDS:
            yield lo, hi, DIGIT_WORDS[part]
        elif part.startswith("plus"):
            yield lo, hi, "+"
        elif not part.strip(" -"):
            yield lo, hi, "" if single[k - 1] and single[k + 1] else " "
        elif not part.isdigit():
            yield lo, hi, "."


def find_disguised(text: str, spelled: bool = True) -> list[tuple[int, int, int]]:
    """Identifiers that show only after rewriting, as spans of the source.

    ``spelled`` may be False if the text is known to have no numbers in words."""
    if not spelled and not _looks_disguised(text):
        return []
    view = Rewritten(text)
    view.replace(re.compile(r"[^\x00-\x7F]"), _plain_letters)
    view.replace(DISGUISED_MAIL, _plain_mail)
    view.replace(SPELLED, _plain_numbers)
    if view.text == text:
        return []
    found = ((kind, view.start[lo], view.end[hi - 1]) for kind, lo, hi in find_identifiers(view.text))
    return [(kind, lo, hi) for kind, lo, hi in found if not text[lo:hi].isascii() or not _is_plain(kind, text[lo:hi])]


def _is_plain(kind: int, source: str) -> bool:
    return (kind, 0, len(source)) in find_identifiers(source)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{lo}:{hi}" for kind, lo, hi in spans)


def _found(batches):
    for batch in batches:
        rows = []
        for text, spelled in zip(batch["text"].to_pylist(), _spells_numbers(batch["text"]).tolist(), strict=True):
            plain = find_identifiers(text) if text else []
            # a disguised identifier lies apart from the plain ones, or is more than the plain part of it
            extra = [x for x in (find_disguised(text, spelled) if text else [])
                     if all(x[2] <= lo or hi <= x[1] or x[1] <= lo and hi <= x[2] and hi - lo < x[2] - x[1]
                            for _, lo, hi in plain)]
            counts = [sum(kind == k for kind, _, _ in plain) for k in range(len(KINDS))]
            rows.append((*counts, _joined(plain), _joined(sorted(plain + extra))))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()] * 2, strict=True))],
            ["doc_id", *(f"n_{k}" for k in KINDS), "plain_spans", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_email, n_ip, n_card, n_phone, plain_spans and spans, one row per document.

    Spans are written kind:start:end in code points, end exclusive, joined by commas, by
    kind and start.  ``plain_spans`` and the counts hold identifiers written openly,
    ``spans`` the disguised ones too.  NULL is read as an empty text.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _found, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", plain_spans string, spans string")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the openly written spans."""
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2("plain_spans", 256).alias("base_sha256"), "spans")
