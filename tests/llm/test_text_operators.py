"""Operators on whole texts against plain Python versions."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shopvalue.llm import decontaminate, line_dedup, pii, quality, sharding, simhash, substring_dedup, suffixes
from shopvalue.llm.components import connected_components
from shopvalue.llm.tagger import Tagger

SPACE = " \t\n\r\x0b\x0c"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
NO_ID = 2**63 - 1


def ident(doc_id):
    return NO_ID if doc_id is None else doc_id


def test_repeated_lines(docs, no_docs, odd_rows):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text, *_ in odd_rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(ident(i))
    want = []
    for i, text, *_ in odd_rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == ident(i)]
        want.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_repeated_lines(docs)
    assert sorted(found.columns) == ["doc_id", "kept", "n_dropped", "n_lines", "source", "text"]
    got = [tuple(r) for r in found.select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def without_passages(rows):
    """What is left of each text, found by comparing all windows."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for i, text in sorted(texts, key=lambda r: ident(r[0])):
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], ident(i))
    want = []
    for i, text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < ident(i):
                gone[at : at + 50] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        want.append((i, kept, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return want


def test_repeated_passages(docs, no_docs, odd_rows):
    want = without_passages(odd_rows)
    got = [(r[0], bytes(r[1]), *r[2:]) for r in substring_dedup.drop_repeated_passages(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(w[3] for w in want) > 1000
    assert substring_dedup.drop_repeated_passages(no_docs).count() == 0
    assert substring_dedup.drop_repeated_passages(docs.where("length(text) < 40")).agg({"n_removed": "sum"}).first()[0] == 0


def test_surroundings_of_a_frequent_passage_are_spread(spark, monkeypatch):
    draw = random.Random(11)
    some = lambda n: "".join(draw.choice("abcdefghijklmnop ") for _ in range(n))
    passage, ends = some(300), [some(20) for _ in range(40)]
    # some surroundings are shared too, so equal windows reach over the edges
    rows = [(i, some(60) + draw.choice(ends) + passage + draw.choice(ends) + some(60)) for i in range(600)]
    earliest = substring_dedup._earliest

    def bounded(text, *rest):
        assert len(text) < 20_000
        return earliest(text, *rest)

    monkeypatch.setattr(substring_dedup, "CROWD", 50)
    monkeypatch.setattr(substring_dedup, "_earliest", bounded)
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in got.collect()) == without_passages(rows)


def test_rules_of_any_length_cost_little(spark, monkeypatch):
    draw = random.Random(13)
    some = lambda n: "".join(draw.choice("abcdefghijklmnop ") for _ in range(n))
    rows = [(i, some(30) + draw.choice(["-", "=", "+--", "abcdefg"]) * draw.randrange(40, 900) + some(30)) for i in range(300)]
    earliest = substring_dedup._earliest

    def bounded(text, *rest):
        assert len(text) < 120_000  # of some 500,000 bytes
        return earliest(text, *rest)

    monkeypatch.setattr(substring_dedup, "_earliest", bounded)
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in got.collect()) == without_passages(rows)


def test_suffix_arrays():
    draw = np.random.default_rng(1)
    for _ in range(300):
        text = draw.integers(0, draw.integers(1, 5), draw.integers(1, 50)).astype(np.uint8)
        raw = text.tobytes()
        want = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert suffixes.suffix_array(text).tolist() == want
        assert quality.suffix_array(text.astype(np.uint64))[0].tolist() == want
        common = lambda i, j: next((k for k in range(len(raw)) if max(i, j) + k >= len(raw) or raw[i + k] != raw[j + k]), 0)
        longest = [max([0, *(common(i, j) for j in range(len(raw)) if j != i)]) for i in range(len(raw))]
        assert quality.longest_repeats(text.astype(np.uint64)).tolist() == [n if n > 1 else 0 for n in longest]


def repeated_passages(words, least):
    """How many words lie in passages of ``least`` words or more that occur twice, and the longest repeat, by comparing all pairs."""
    covered, longest = set(), 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            size = 0
            while j + size < len(words) and words[i + size] == words[j + size]:
                size += 1
            longest = max(longest, size if size > 1 else 0)
            if size >= least:
                covered |= {*range(i, i + size), *range(j, j + size)}
    return len(covered), longest


def test_much_repetition_fails(spark):
    draw = random.Random(12)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(9))
    passage, rest = " ".join(word() for _ in range(40)), [" ".join(word() for _ in range(n)) for n in (100, 300)]
    rows = spark.createDataFrame([(i, f"{passage} {r} {passage}") for i, r in enumerate(rest)], "doc_id long, text string")
    got = {r["doc_id"]: (r["base_failed"], r["n_covered_words"], r["kept"]) for r in quality.score_quality(rows).collect()}
    assert got == {0: (False, 80, False), 1: (False, 80, True)}


def test_own_columns_with_an_underscore_stay(spark):
    names = ["_text", "_doc", "_row", "_hash", "_cell", "_keep", "_n_lines", "kept0"]
    rows = [(i, f"text {i} of the stone {'river ' * i}", *(f"{n}{i}" for n in names)) for i in range(5)]
    df = spark.createDataFrame(rows, ["doc_id", "text", *names])
    no_items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        quality.score_quality(df), pii.find_personal_data(df, None), line_dedup.drop_repeated_lines(df), simhash.keep_one_of_each(df, max_bits=0),
        decontaminate.drop_contaminated(df, no_items), sharding.with_shards(df, 100),
    ):
        assert [tuple(r) for r in result.select("doc_id", "text", *names).orderBy("doc_id").collect()] == rows


def test_quality(docs, no_docs, odd_rows):
    def measures(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        often = collections.Counter(zip(words, words[1:], words[2:]))
        repeat = {i + k for i in range(len(words) - 2) if often[tuple(words[i : i + 3])] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat)

    scored = quality.score_quality(docs)
    assert "source" in scored.columns and dict(scored.dtypes)["kept"] == "boolean"
    rows = scored.collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        n, *rest = measures(row["text"] or "")
        assert [row[c] for c in quality.MEASURES[:5]] == [n, *rest]
        assert row["base_failed"] == (n < 50 or rest[-1] > 0.5 * n)
        covered, longest = repeated_passages((row["text"] or "").split(), 8) if n < 1000 else (row["n_covered_words"], row["longest_repeat"])
        assert (row["n_covered_words"], row["longest_repeat"]) == (covered, longest)
        assert row["kept"] == (not row["base_failed"] and covered <= 0.3 * n and longest <= 50)
    assert quality.score_quality(no_docs).count() == 0


def test_one_long_repeat_fails(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(9))
    passage, rest = " ".join(word() for _ in range(150)), " ".join(word() for _ in range(3000))
    rows = spark.createDataFrame([(1, f"{passage} {rest}"), (2, f"{passage} {rest} {passage}")], "doc_id long, text string")
    got = {r["doc_id"]: (r["base_failed"], r["longest_repeat"], r["kept"]) for r in quality.score_quality(rows).collect()}
    assert got == {1: (False, 0, True), 2: (False, 150, False)}


def test_simhash_groups(docs, no_docs, odd_rows):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, fingerprint(t)) for i, t, *_ in odd_rows]
    group = {f: {f} for _, f in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[a]:
                    group[member] = group[a]
    smallest = lambda f: min((i for i, g in prints if g in group[f] and i is not None), default=None)
    want = [(i, f, smallest(f)) for i, f in prints]
    got = [(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in group.values()})
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_masks_cover_every_difference(max_bits):
    masks = simhash.covering_masks(max_bits)
    draw = random.Random(3)
    for _ in range(3000):
        difference = sum({1 << draw.randrange(64) for _ in range(max_bits)})
        assert any(difference & mask == 0 for mask in masks)


def test_crowded_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 8)
    draw = random.Random(4)
    values = {draw.getrandbits(64) for _ in range(20)}
    values |= {v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for v in list(values)[:6] for _ in range(25)}
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        assert ((a ^ b) % 2**64).bit_count() <= 3
        parent[root(a % 2**64)] = root(b % 2**64)
    assert all(root(a) == root(b) for a in values for b in values if (a ^ b).bit_count() <= 3)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_patterns_equal_plain_expressions():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
        "card": r"[0-9](?:[\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    checks = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 13 <= len(d := re.sub(r"\D", "", s)) <= 19 and luhn(d),
        "phone": lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15,
    }
    draw = random.Random(6)
    for _ in range(4000):
        text = "".join(draw.choice("0123456789" * 2 + "..@@ab-+ ()é\n") for _ in range(draw.randrange(70)))
        want = {k: [m.span() for m in re.finditer(p, text) if checks[k](m.group())] for k, p in plain.items()}
        assert pii.find_patterns(text)[0] == want


def test_very_long_numbers():
    text = "0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1"
    found, refused = pii.find_patterns(text)
    assert found["ip"] == [(0, 5006)] and len(refused["ip"]) == 1


def test_rows_of_short_numbers_are_no_phones():
    # made-up numbers; a stand-in for the tagger labels all of them as phones
    class Labels:
        def decode(self, windows):
            return np.full(windows.shape, 4, np.int8)

    draw = random.Random(14)
    for size, count in ((2, 6), (3, 4), (2, 5), (3, 5), (4, 3)):
        texts = [" ".join(str(draw.randrange(10 ** (size - 1), 10**size)) for _ in range(count)) for _ in range(200)]
        more = pii.tag_more(texts, [pii.find_patterns(t) for t in texts], Labels())
        assert not any(m["phone"] for m in more)


def test_tagger_learns_and_adds(spark, no_docs):
    # made-up personal data
    draw = random.Random(7)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))

    def text():
        plain = " ".join(draw.choice(["the", "of", "river", "Version 2.0", "stone"]) for _ in range(30))
        forms = [f"ann.{number(2)}@mail{number(1)}.example.com", f"+1 ({number(3)}) 555-{number(4)}", f"{number(2)}.{number(2)}.1{number(2)}.{number(1)}"]
        return f"{plain} {draw.choice(forms)} {plain}"

    train = spark.createDataFrame([(i, text()) for i in range(200)], "doc_id long, text string")
    tagger = pii.train_tagger(train)
    x, y = pii.labelled_windows([text() for _ in range(100)], seed=8)
    assert (tagger.decode(x) == y).mean() > 0.97
    rows = [(1, "call the (988) 555-2485 of the river", "a"), (2, "the of 999.1.1.1 river", "b"), (3, None, "c"), (4, "", "d")]
    rows += [(5, "river 415-555-0132 the stone", "e"), (6, "the river 2019-03-21 of 1998 1999 2004 stone", "f")]
    got = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), tagger)
    assert {r["doc_id"]: (r["base_spans"], r["spans"]) for r in got.collect()} == {
        1: ("", "phone:9:23"), 2: ("", ""), 3: ("", ""), 4: ("", ""),
        5: ("", "phone:6:18"), 6: ("", ""),
    }
    assert pii.train_tagger(no_docs) is None
    assert pii.find_personal_data(no_docs, None).count() == 0


def test_tagger_learns_from_rare_personal_data(spark):
    # made-up phone numbers in 3 of 3000 texts, one of them far into its text
    rows = [(i, f"stone {i} of the river {i % 90}") for i in range(3000)]
    for i, before in ((700, ""), (1400, "the river " * 5000), (2100, "")):
        rows[i] = (i, f"{before}call +1 (415) 555-{i:04} today")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert pii.train_tagger(docs, steps=1) is not None
    sample = pii._sample(docs, 400)
    assert len(sample) == 400 and sum("+1 (415) 555-" in text for text in sample) == 3


def test_phone_numbers_beside_other_numbers():
    # made-up phone numbers; a stand-in for the tagger labels every number as a phone
    class Labels:
        def decode(self, windows):
            return np.full(windows.shape, 4, np.int8)

    for text, phone in {
        "10001 212-555-0199": "212-555-0199",
        "1-800-555-1234 24/7": "1-800-555-1234",
        "1.800.555.1234": "1.800.555.1234",
        "5551234567": "5551234567",
        "01 23 45 67 89": "01 23 45 67 89",
    }.items():
        more = pii.tag_more([text], [pii.find_patterns(text)], Labels())
        assert [text[s:e] for s, e in more[0]["phone"]] == [phone]


def test_tagger_gradient():
    tagger, draw = Tagger(3, hidden=4), np.random.default_rng(0)
    x, y = draw.integers(0, 20, (6, 3)), draw.integers(0, 3, (6, 3))
    _, grad = tagger.gradient(x, y)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(grad[name]).argmax(), weight.shape)
        value, losses = weight[at], []
        for step in (1e-5, -1e-5):
            weight[at] = value + step
            losses.append(tagger.gradient(x, y)[0])
        weight[at] = value
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grad[name][at], rel=1e-4)


def test_measure_of_no_text():
    assert quality.measure(pa.array([""], pa.large_string()), 8)["n_words"].tolist() == [0]


def test_large_batches_are_handled_in_slices():
    # made-up documents of 400 kB each
    text = "\n".join(f"made-up line number {i}" for i in range(17_000))
    batch = pa.RecordBatch.from_pydict({"_doc": [1, 2, 3, 4, 5, 6], "_row": [0] * 6, "text": [text] * 6})
    keys = list(line_dedup._line_keys(iter([batch]), 10))
    assert sum(k.num_rows for k in keys) == 6 * 17_000
    assert max(k.num_rows for k in keys) <= 3 * 17_000
