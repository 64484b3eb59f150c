"""Find and mask personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Plain identifiers are found in the text as it stands. Disguised ones are found in a second reading:
small transducers rewrite look-alike characters, spelled digits and "(at)" / "dot" disguises, the
same rules search the rewritten text, and each hit is mapped back to the characters it came from.
The second reading adds the spans that are not within one of the first of the same kind.

Spans count characters (code points), end exclusive. A null text is empty and holds nothing; each
row is judged by itself, so repeated rows repeat their result.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from importlib.resources import files
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read_table, rows_of, text_column

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end, place of the kind in KINDS

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Digit words as people spell numbers out.
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# Characters that look like Latin letters (Cyrillic, then Greek), and the letters they look like.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХ" "οαινΑΒΕΗΙΚΜΝΟΡΤΧ",
                      "aeopcyxijsdhlABEKMHOPCTX" "oaivABEHIKMNOPTX"))
# Wide and mathematical characters, and the digits of Arabic and Persian, stand for plain ones.
_STYLED = {chr(c): plain for c in [*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)]
           if (plain := normalize("NFKC", chr(c))).isascii()}
_DIGITS = {chr(zero + i): str(i) for zero in (0x660, 0x6F0) for i in range(10)}
_FORMS = str.maketrans(LOOKALIKES | _STYLED | _DIGITS)
_ODD = re.compile(f"[{''.join(LOOKALIKES)}！-～\U0001D400-\U0001D7FF{''.join(_DIGITS)}]")
_UNSEEN = "[\u00ad\u200b-\u200d\u2060\ufeff]+"  # characters without width
_REFERENCE = "&(?:#0*64|#x0*40|commat);"  # "@" as markup writes it
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
# Without brackets, "at" and "dot" are ordinary words unless a top-level domain follows. Some of
# these are words too, as in "look at the dot in the middle".
_ENDINGS = "|".join(files("kassa.llm").joinpath("top_level_domains.txt").read_text("ascii").split())
_NO_HOST = (r"(?!(?:the|an?|this|that|each|every|one)\s+dot\s+"
            r"(?:am|as|at|be|by|do|in|is|it|no|so|to)\b)")
# An ending that begins a sentence, as in "at home dot It was late".
_NO_ENDING = r"(?!(?-i:Am|As|At|Be|By|Do|In|Is|It|Me|My|No|So|To)\b)"
_REWRITES = re.compile(
    rf"(?P<digits>\b(?:plus\s+)?{_WORD}(?:[\s-]+{_WORD})+\b)"
    r"|(?P<at>\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*"
    rf"|\s+at\s+{_NO_HOST}"
    r"(?=[a-z0-9-]+(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]"
    rf"|(?:\s+dot\s+[a-z0-9-]+)*\s+dot\s+{_NO_ENDING}(?:{_ENDINGS})\b))"
    rf"|{_REFERENCE}|_at_(?=[a-z0-9-]+_dot_))"
    rf"|(?P<unseen>{_UNSEEN})"
    rf"|(?P<bare>\s+at\s+(?=(?:[a-z0-9-]+\.)+(?:{_ENDINGS})\b))"
    r"|(?P<dot>(?<=[a-z0-9])(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+|_dot_)(?=[a-z0-9]))", re.I)
# A mailbox before "at": a name with a dot, digit or underscore, or one after a word for writing.
_MAILBOX = re.compile(
    r"(?<![a-z0-9_.%+-])(?:(?=[a-z0-9_.%+-]*[a-z])(?=[a-z%+-]*[0-9._])[a-z0-9_.%+-]*[a-z0-9]"
    r"|(?:e-?mails?|write|contact)(?:\s+(?:me|us|to|is|address))*\s*:?\s+[a-z0-9_%+-]+)"
    r"(?P<gap>\s+)(?=at\s)", re.I)
_HINT = re.compile(rf"\bdot\b|\bat\s+[a-z0-9-]+\.[a-z0-9]|[\[({{<]\s*(?:at|@|\.)\s*[\])}}>]|\b{_WORD}[\s-]+{_WORD}\b"
                   rf"|_at_|{_REFERENCE}|{_UNSEEN}", re.I)
_SPELLED = re.compile(rf"plus|{_WORD}", re.I)


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        digit *= 1 + place % 2
        total += digit - 9 * (digit > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly: per kind the leftmost that don't overlap, if they are valid."""
    spans, taken, last = [], 0, 0
    at = text.find("@")
    while at >= 0:
        local = at - len(text[max(taken, last) : at]) + len(
            text[max(taken, last) : at].rstrip(_LOCAL))
        last = at + 1
        if local < at and (domain := _DOMAIN.match(text, at + 1)):
            taken = domain.end()
            spans.append((local, taken, 0))
        at = text.find("@", max(last, taken))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                   for part in m[0].split(".")):
                spans.append((m.start(), m.end(), 1))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), m.end(), 2))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans.append((m.start(), m.end(), 3))
    return sorted(spans, key=lambda span: (span[0], span[2]))


def rewritten(text: str) -> tuple[str, list[int], list[tuple[int, int, bool]]]:
    """The text without disguises, as pieces: where each begins in the new text, and its (start,
    end, changed) in the old one. An unchanged piece keeps its characters one by one."""
    pieces, begins, origin, done, length = [], [], [], 0, 0

    def add(piece: str, start: int, end: int, changed: bool) -> None:
        nonlocal length
        if piece:
            pieces.append(piece)
            begins.append(length)
            origin.append((start, end, changed))
            length += len(piece)

    mailboxes = None  # where they end
    for m in _REWRITES.finditer(text):
        if m["bare"]:
            if mailboxes is None:
                mailboxes = {name.start("gap") for name in _MAILBOX.finditer(text)}
            if m.start() not in mailboxes:
                continue
        add(text[done : m.start()], done, m.start(), False)
        if m["digits"]:
            for word in _SPELLED.finditer(text, m.start(), m.end()):
                add(DIGIT_WORDS.get(word[0].lower(), "+"), word.start(), word.end(), True)
        elif not m["unseen"]:
            add("@" if m["at"] or m["bare"] else ".", m.start(), m.end(), True)
        done = m.end()
    add(text[done:], done, len(text), False)
    return "".join(pieces), begins, origin


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show once disguises are undone, as spans of ``text``."""
    clear = text if text.isascii() or not _ODD.search(text) else text.translate(_FORMS)
    if clear is text and not _HINT.search(text):
        return []
    new, begins, origin = rewritten(clear)
    spans = []
    for start, end, kind in plain_spans(new):
        first, last = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        a, b = origin[first], origin[last]
        begin = a[0] if a[2] else a[0] + start - begins[first]
        stop = b[1] if b[2] else b[0] + end - begins[last]
        if not any(x <= begin and stop <= y and kind == own for x, y, own in plain):
            spans.append((begin, stop, kind))
    return spans


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, such as <EMAIL>; overlaps become one."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, every = [], [], []
        for text in text_column(batch).to_pylist():
            plain = plain_spans(text)
            kinds = [span[2] for span in plain]
            counts.append([kinds.count(i) for i in range(len(KINDS))])
            digests.append(hashlib.sha256(_joined(plain).encode()).hexdigest())
            more = disguised_spans(text, plain)
            every.append(_joined(sorted(plain + more, key=lambda s: (s[0], s[2]))))
        columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(KINDS))]
        yield pa.record_batch(
            [batch.column("doc_id"), *columns, pa.array(digests, pa.string()),
             pa.array(every, pa.string())],
            ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how many plain identifiers of each kind it holds, a
    digest of their spans, and all spans, disguised ones too, as kind:start:end by start."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                "base_sha256 string, spans string")


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in rows_of(iter([batch]), 2000):
            texts = []
            for text in part.column("text").to_pylist():
                plain = plain_spans(text or "")
                spans = sorted(plain + disguised_spans(text or "", plain))
                texts.append(masked(text, spans) if spans else text)
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.types[at]))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind; other columns as they are."""
    return docs.mapInArrow(_masked, docs.schema)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
