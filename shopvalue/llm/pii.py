"""Find personal data: e-mail and IP addresses, card and phone numbers.

Patterns with checks (number ranges, the Luhn digit) find what is written in
the usual way.  A character tagger, trained on what the patterns find in a
bounded sample and on looser spellings of it, adds forms that they miss, such
as phone numbers without a country code.  It never overrules the patterns: what
they accepted stays, and what they refused isn't added as the same kind.  It may
hold another kind: a postcode and a phone number can look like one wrong card.

Every span holds a digit or an ``@``, so only windows around those characters
that no pattern has settled are tagged.  Windows overlap by half; each character takes
its label from the window that it is most central in.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import groupby, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm.shared import columns_ddl, keeps_columns, text_slices
from shopvalue.llm.tagger import PAD, WINDOW, Tagger, char_classes
from shopvalue.session import checkpoint, ship_package
from shopvalue.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 400  # texts that the tagger learns from, half of them with personal data,
SAMPLE_CHARS = 20_000  # and how much of each
Span = tuple[int, int]

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_USER = re.compile(r"[A-Za-z0-9._%+-]")
# numbers begin where no digit precedes: a match can't begin later in the same run
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# a phone number, maybe with a postcode or year before it and hours after it
_AMONG_NUMBERS = re.compile(r"(?:(?:[0-9]{5}|(?!00)[0-9]{4}) +)?((?:1[ ./-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ ./-]?[0-9]{3}[ ./-]?[0-9]{4})(?: +.*)?")
_MARK = re.compile(r"[0-9@]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _USER.match(text, start - 1):
            start -= 1
        host = _HOST.match(text, at)
        if start < at and host:
            end = host.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_patterns(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Spans by kind: accepted ones, and those refused for a wrong number range or check digit."""
    found: dict[str, list[Span]] = {"email": list(_emails(text)), "ip": [], "card": [], "phone": []}
    refused: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    for match in _IP.finditer(text):
        parts = match.group().split(".")
        fits = all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in parts)
        (found if fits else refused)["ip"].append(match.span())
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19:
            (found if passes_luhn(digits) else refused)["card"].append(match.span())
    for match in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match.group()) <= 15:
            found["phone"].append(match.span())
    return found, refused


def _loosen(kind: str, value: str, draw: random.Random) -> str:
    """Another spelling of a value that the patterns don't accept."""
    digits = re.sub(r"\D", "", value)
    if kind == "phone":
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        forms = [f"({a}) {b}-{c}", f"{a}.{b}.{c}", f"{a}/{b}-{c}", f"({a}) {b} {c}", f"0{a} {b} {c}", f"1-{a}-{b}-{c}"]
        pairs = f"0{digits[-9:]}"
        forms += [f"1.{a}.{b}.{c}", *[a + b + c] * 4, *[" ".join(pairs[i : i + 2] for i in range(0, 10, 2))] * 3, f"{a}{b[:2]} {b[2:]}{c}"]
        return draw.choice([*forms, *[f"{a}-{b}-{c}"] * 8, *[f"{a} {b} {c}"] * 4])
    if kind == "card":
        return draw.choice("./_").join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == "ip":
        return draw.choice(["[.]", " . ", "(.)"]).join(value.split("."))
    return value.replace("@", draw.choice([" @ ", "@ ", "[@]"]))


def _decoy(draw: random.Random) -> str:
    """A made-up number that isn't personal: a date, an amount, a version, a book."""
    a, b, c = draw.randrange(10, 60), draw.randrange(10, 29), draw.randrange(1000, 9999)
    forms = [f"20{b}-{a % 12 + 1:02}-{b}", f"20{b}-{a % 12 + 1:02}-{b} {b % 24}:{a}:{b}", f"{a},{c % 1000:03}.{b}", f"{b}/{a % 12 + 1}/{c}"]
    forms += [f"978-{a % 9}-{b}-{c}{a}-{b % 9}", f"{a % 9}-{b}{a % 9}-{c}{b % 9}-{a % 9}"]
    return draw.choice([*forms, f"v{a % 9}.{b}.{c}", f"{c}{c}", f"{b}:{a}", f"{a}-{b} {c}"])


def _neighbour(draw: random.Random) -> str:
    """A made-up number that often stands beside a phone number: a postcode, a year, hours."""
    a, b = draw.randrange(1, 12), draw.randrange(10000, 99999)
    return draw.choice([f"{b}", f"{b}", f"{draw.randrange(1950, 2030)}", "24/7", f"{a}-{a % 9 + 1}", f"{a}:30"])


def labelled_windows(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Training windows around every mark, with spans as the patterns label
    them and, twice as often, in a looser spelling or replaced by other numbers."""
    draw, x, y = random.Random(seed), [], []
    for text in texts:
        found, _ = find_patterns(text)
        spans = sorted((s, e, k) for k, kind in enumerate(KINDS, 1) for s, e in found[kind])
        for loose in (False, True, True):
            out, labels, end = [], [], 0
            for start, stop, kind in spans:
                if start < end:
                    continue
                value, before, after = text[start:stop], "", ""
                if loose and draw.random() < 0.3:
                    value, kind = _decoy(draw), 0
                elif loose:
                    value = _loosen(KINDS[kind - 1], value, draw)
                    if KINDS[kind - 1] == "phone":
                        before = f"{_neighbour(draw)} " if draw.random() < 0.3 else ""
                        after = f" {_neighbour(draw)}" if draw.random() < 0.3 else ""
                out += [text[end:start], before, value, after]
                labels += [np.zeros(start - end + len(before), np.int64), np.full(len(value), kind), np.zeros(len(after), np.int64)]
                end = stop
            whole, label = "".join([*out, text[end:]]), np.concatenate([*labels, np.zeros(len(text) - end, np.int64)])
            classes, last = np.pad(char_classes(whole), WINDOW), -WINDOW
            label = np.pad(label, WINDOW)
            for mark in _MARK.finditer(whole):
                if mark.start() - last > WINDOW // 3:
                    last = mark.start()
                    at = last + draw.randrange(WINDOW // 4, WINDOW)
                    x.append(classes[at : at + WINDOW])
                    y.append(label[at : at + WINDOW])
    return np.array(x).reshape(-1, WINDOW), np.array(y, np.int64).reshape(-1, WINDOW)


def _sample(docs: DataFrame, size: int) -> list[str]:
    """Up to ``size`` pieces of text: half around personal data, with each kind
    as often as the others if the table holds enough of it, half with other digits.

    All texts are searched, so what is rare is found too; texts are chosen by
    their hash, and copies count once."""
    texts = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("key"), "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, dict[int, int]] = {kind: {} for kind in (*KINDS, "none")}
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                found, _ = find_patterns(text.as_py())
                for kind, first in {k: spans[0][0] for k, spans in found.items() if spans}.items() or [("none", 0)]:
                    best[kind][key] = max(0, first - WINDOW) if first > SAMPLE_CHARS // 2 else 0
            for kind, keys in best.items():
                best[kind] = dict(sorted(keys.items())[:size])
        rows = [(kind, key, start) for kind, keys in best.items() for key, start in keys.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("kind", "key", "start"), row, strict=True)) for row in rows], schema)

    schema = pa.schema([("kind", pa.string()), ("key", pa.int64()), ("start", pa.int64())])
    found = checkpoint(texts.mapInArrow(search, "kind string, key long, start long"))
    first = {k: found.where(F.col("kind") == k).select("key", "start").distinct().orderBy("key").limit(size).collect() for k in (*KINDS, "none")}
    in_turn = dict.fromkeys(tuple(row) for rows in zip_longest(*(first[k] for k in KINDS)) for row in rows if row)
    pieces = [*in_turn][: size // 2]
    pieces += [tuple(row) for row in first["none"][: size - len(pieces)]] if pieces else []
    if not pieces:
        return []
    starts = docs.sparkSession.createDataFrame(pieces, "key long, start long")
    piece = F.substring("text", F.col("start").cast("int") + 1, F.lit(SAMPLE_CHARS)).alias("text")
    return sorted(r["text"] for r in texts.join(F.broadcast(starts), "key").select("key", "start", piece).distinct().collect())


def train_tagger(docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS, steps: int = 600) -> Tagger | None:
    """Fit the tagger to at most ``max_documents`` texts.  None if no text of
    the table holds personal data that the patterns find."""
    ship_package(docs.sparkSession)
    x, y = labelled_windows(_sample(docs, max_documents))
    if not y.any():
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(x, y, steps)
    return tagger


def _plausible(kind: str, value: str) -> bool:
    """Whether a tagged span holds what its kind can't do without."""
    groups = re.findall(r"[0-9]+", value)
    digits = sum(map(len, groups))
    if kind == "email":
        return re.search(r"[A-Za-z0-9]\W{0,3}@\W{0,3}[A-Za-z0-9-]+\.[A-Za-z]", value) is not None
    if kind == "ip":
        return len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    if kind == "card":
        return 13 <= digits <= 19 and passes_luhn("".join(groups))
    # lists of years, book numbers and rows of a table look much like phone numbers
    whole = "".join(groups)
    book = digits == 13 and whole[:3] in ("978", "979") and sum(int(d) * (1 + i % 2 * 2) for i, d in enumerate(whole)) % 10 == 0
    alike = len(groups) > 1 and len({len(g) for g in groups}) == 1
    listed = alike and not (len(groups) == 5 and digits == 10 and whole[0] == "0")  # as in 01 23 45 67 89
    return 10 <= digits <= 15 and not book and not listed and re.fullmatch(r"[0-9 ()./-]+", value) is not None


def tag_more(texts: list[str], patterns: list[tuple[dict[str, list[Span]], dict[str, list[Span]]]], tagger: Tagger) -> list[dict[str, list[Span]]]:
    """Spans that the tagger finds outside the accepted ones, and outside those refused as the same kind, for each text."""
    half, quarter = WINDOW // 2, WINDOW // 4
    windows, places, classes = [], [], {}
    for i, (text, (accepted, _)) in enumerate(zip(texts, patterns, strict=True)):
        taken = np.zeros(len(text) + 1, bool)
        for start, end in (span for spans in accepted.values() for span in spans):
            taken[start:end] = True
        cores = {m.start() // half + d for m in _MARK.finditer(text) if not taken[m.start()] for d in (-1, 0, 1)}
        if cores:
            classes[i] = taken
            padded = np.pad(char_classes(text), (quarter, WINDOW), constant_values=PAD)
            for core in sorted(c for c in cores if 0 <= c * half < len(text)):
                windows.append(padded[core * half : core * half + WINDOW])
                places.append((i, core * half))
    found: list[dict[str, list[Span]]] = [{k: [] for k in KINDS} for _ in texts]
    labels = [tagger.decode(np.array(windows[s : s + 2048])) for s in range(0, len(windows), 2048)]
    centre = np.concatenate(labels)[:, quarter : quarter + half] if labels else []
    for i, group in groupby(zip(places, centre, strict=True), key=lambda pair: pair[0][0]):
        text, taken = texts[i], classes[i]
        label = np.zeros(len(text) + half, np.int8)
        for (_, start), part in group:
            label[start : start + half] = part
        label = label[: len(text)]
        border = np.flatnonzero(np.diff(label, prepend=0, append=0))
        for start, end in zip(border[:-1].tolist(), border[1:].tolist(), strict=True):
            if label[start]:
                value = text[start:end]
                start, end = end - len(value.lstrip()), start + len(value.rstrip())
                kind = KINDS[label[start] - 1] if start < end else None
                among = _AMONG_NUMBERS.fullmatch(text, start, end) if kind == "phone" else None
                start, end = among.span(1) if among else (start, end)
                refused = kind and any(s < end and start < e for s, e in patterns[i][1][kind])
                if kind and not refused and not taken[start:end].any() and _plausible(kind, text[start:end]):
                    found[i][kind].append((start, end))
    return found


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


@keeps_columns
def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add ``base_spans`` (found by patterns) and ``spans`` (all) to each document.

    Both are lists like ``email:10:31,phone:40:57``: kind, first code point and
    the one after the last.  Columns of these names are replaced; null and
    empty texts have none.
    """
    ship_package(docs.sparkSession)
    base = docs.drop("base_spans", "spans")
    names = base.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.append_column("_text", batch.column("text")), "_text"):
                texts = part.column("_text").to_pylist()
                marked = [i for i, text in enumerate(texts) if _MARK.search(text)]
                patterns = [find_patterns(texts[i]) for i in marked]
                more = tag_more([texts[i] for i in marked], patterns, tagger) if tagger else [{k: [] for k in KINDS}] * len(marked)
                columns = [[""] * len(texts), [""] * len(texts)]
                for i, (found, _), extra in zip(marked, patterns, more, strict=True):
                    columns[0][i] = _listed(found)
                    columns[1][i] = _listed({k: found[k] + extra[k] for k in KINDS})
                arrays = [*(part.column(n) for n in names), *(pa.array(c, pa.string()) for c in columns)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*names, "base_spans", "spans"])

    return base.mapInArrow(add, columns_ddl(base) + ", base_spans string, spans string")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind and positions of personal data in every stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
