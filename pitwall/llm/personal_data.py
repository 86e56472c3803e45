"""Detection of personal data, also where it is disguised.

Identifiers are first found in a text as it stands.  Then a chain of
transducers undoes disguises (look-alike characters, spelled-out digits, "at"
and "dot" written as words) while keeping, for every character it writes, the
source range it came from.  Identifiers found only in the result are mapped
back to the source text and added.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_ADDRESS = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _ADDRESS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of plain identifiers, sorted; kind is a place in ``KINDS`` and offsets count characters."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p := part.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for part in m[0].split("."))]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


#: Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKALIKES = str.maketrans("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅαοιυνκρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                            "aeopcyxijshdqwABEKMHOPCTYXIJSaoiuvkpABEZHIKMNOPTYX")
_OTHER_SCRIPT = re.compile("[Ͱ-ԯ٠-٩۰-۹०-९‐-―﹒﹫！-～]")
_DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
                "eight": "8", "nine": "9", "plus": "+", "dot": ".", "point": "."}
_SPELLED = re.compile(r"\b(?:plus[\s-]+)?(?:{0})(?:[\s,-]+(?:{0}|dot|point)){{3,}}\b".format(
    "zero|oh|one|two|three|four|five|six|seven|eight|nine"), re.IGNORECASE)
_DISGUISED = re.compile(r"""\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*
                        |(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]+(?:\s*[\[({<]\s*dot|\s+dot\s))
                        |(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9])""", re.IGNORECASE | re.VERBOSE)


def _plain_character(m: re.Match) -> str:
    char = m[0]
    if (digit := unicodedata.digit(char, None)) is not None:
        return str(digit)
    if "‐" <= char <= "―":
        return "-"
    plain = unicodedata.normalize("NFKC", char).translate(_LOOKALIKES)
    return plain if len(plain) == 1 else char


def _plain_digits(m: re.Match) -> str:
    return "".join(_DIGIT_WORDS[w] for w in re.findall("[a-z]+", m[0].lower()))


def _plain_sign(m: re.Match) -> str:
    return "@" if "@" in m[0] or "at" in m[0].lower() else "."


def undisguised(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text without disguises and each character's source range (starts, ends), or None if there are none."""
    steps = []
    if not text.isascii():
        steps.append((_OTHER_SCRIPT, _plain_character))
    steps += [(_SPELLED, _plain_digits), (_DISGUISED, _plain_sign)]
    starts = ends = None
    for pattern, replace in steps:
        if pattern is _DISGUISED and not re.search(r"(?i)dot|[\[({<]\s*(?:at|@|\.)\s*[\])}>]", text):
            continue
        at, parts, new_starts, new_ends = 0, [], [], []
        for m in pattern.finditer(text):
            if starts is None:
                starts, ends = list(range(len(text))), list(range(1, len(text) + 1))
            plain = replace(m)
            parts += [text[at:m.start()], plain]
            new_starts += starts[at:m.start()] + [starts[m.start()]] * len(plain)
            new_ends += ends[at:m.start()] + [ends[m.end() - 1]] * len(plain)
            at = m.end()
        if at:
            text = "".join(parts) + text[at:]
            starts, ends = new_starts + starts[at:], new_ends + ends[at:]
    return None if starts is None else (text, starts, ends)


def find_disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that appear only without disguises, in source offsets; none lies wholly inside one of ``plain``.

    One that reaches beyond a plain identifier is listed next to it: the plain one is then only a part of the whole.
    """
    found = []
    if (clear := undisguised(text)) is not None:
        normal, starts, ends = clear
        for a, kind, b in find_identifiers(normal):
            start, end = starts[a], ends[b - 1]
            if text[start:end] != normal[a:b] and not any(s <= start and end <= e for s, _, e in plain):
                found.append((start, kind, end))
    return found


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, and ``plain`` and ``disguised``, two arrays of ``(kind, start, end)``.

    Spans are sorted by start, then in the order of ``KINDS``; offsets count characters and the end is exclusive.  A null
    text has none.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    listed = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    def scan(batches):
        for batch in batches:
            plain, disguised = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                own = find_identifiers(text)
                plain.append(listed(own))
                disguised.append(listed(find_disguised(text, own)))
            yield pa.record_batch([batch.column(0), pa.array(plain, pa.list_(span)), pa.array(disguised, pa.list_(span))],
                                  names=["doc_id", "plain", "disguised"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, plain {spans}, disguised {spans}")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in the ``documents``; counts and digest cover plain identifiers."""
    found = personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    order = F.array(*map(F.lit, KINDS))
    both = F.array_sort(F.transform(F.concat("plain", "disguised"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("plain"), 256).alias("base_sha256"), joined(both).alias("spans"))
