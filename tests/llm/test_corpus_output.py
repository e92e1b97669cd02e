"""Shards, token files, packing, decontamination, archives and the pipeline."""

import re
import gzip
import collections
import hashlib
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopvalue.llm import decontaminate, packing, sharding, token_files, warc
from shopvalue.llm.encoding import tokenizer_path


def encode(name, text):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def ids_of(value):
    return np.frombuffer(bytes(value), "<u4").tolist()


@pytest.mark.parametrize("limit", [400, 3000, 10**9])
def test_shards_fit(docs, no_docs, odd_rows, limit):
    copies = docs.where("doc_id = 4").withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(12)))).drop("again")
    rows = sharding.with_shards(docs.unionAll(copies), limit).collect()
    assert len(rows) == len(odd_rows) + 12
    size, count = {}, {}
    for r in rows:
        assert r["n_bytes"] == len((r["text"] or "").encode())
        size[r["shard"]] = size.get(r["shard"], 0) + r["n_bytes"]
        count[r["shard"]] = count.get(r["shard"], 0) + 1
    assert all(size[s] <= limit or count[s] == 1 for s in size)
    prefixes = sorted({s.split("-")[0] for s in size})
    assert not any(b.startswith(a) for a, b in zip(prefixes, prefixes[1:]))  # no shard lies within another
    assert sharding.with_shards(no_docs, limit).count() == 0


def test_shard_folders(docs, spark, odd_rows):
    path = tempfile.mkdtemp(prefix="run-") + "/shards"
    sharding.write_shards(docs, path, 3000)
    assert spark.read.parquet(path).count() == len(odd_rows)


def test_word_coding():
    draw = np.random.default_rng(0)
    for round_ in range(60):
        ids = draw.integers(0, 2**63, draw.integers(0, 2000), dtype=np.uint64) >> np.uint64(draw.integers(0, 64))
        if round_ % 3 == 0:
            ids = (ids % np.uint64(50_000)).astype(np.uint32)
        if round_ % 7 == 0:
            ids[::5] = 2 ** (8 * ids.itemsize) - 1
        coded = token_files.pack_ids(ids)
        assert (token_files.unpack_ids(coded) == ids).all()
        if len(ids) > token_files.BLOCK:
            assert (token_files.unpack_ids(coded, 1) == ids[token_files.BLOCK :]).all()


def test_token_files(docs, no_docs, spark, odd_rows):
    path = tempfile.mkdtemp(prefix="run-") + "/tokens"
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"))
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    want = sorted((-1 if i is None else i, encode("word_bpe_49k.json", t)) for i, t, *_ in odd_rows)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], ids_of(r["ids"])) for r in rows) == want
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert order == sorted(order)
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows[:-1])]).tolist()
    token_files.write_token_files(no_docs, path + "-none", tokenizer_path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, path + "-none").count() == 0


def test_packing(docs, no_docs, odd_rows):
    pieces = packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), length=64)
    whole = sorted(packing.sequences(pieces).collect(), key=lambda r: r["sequence_id"])
    assert [len(r["ids"]) // 4 for r in whole[:-1]] == [64] * (len(whole) - 1)
    stream = [i for r in whole for i in ids_of(r["ids"])]
    begins = sorted(64 * r["sequence_id"] + b["offset"] for r in whole for b in r["boundaries"] if b["start"] == 0)
    texts = [stream[a:b] for a, b in zip(begins, [*begins[1:], len(stream)])]
    assert sorted(texts) == sorted(encode("byte_bpe_50k.json", t) for _, t, *_ in odd_rows)
    assert packing.pack(no_docs, tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_packed_sequences_keep_their_ids(spark, docs, odd_rows, small_dir):
    rows = corpus_pipeline.pack_sequences(spark, docs, small_dir).collect()
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
    assert sum(r["length"] for r in rows) == sum(len(encode("byte_bpe_50k.json", t)) for _, t, *_ in odd_rows)


def test_edited_copies_are_found(spark, no_docs):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    items = [[word() for _ in range(40)] for _ in range(5)]
    filler = lambda: " ".join(word() for _ in range(200))
    edited = [w if i % 8 else word() for i, w in enumerate(items[1])]
    texts = [
        filler(),
        f"{filler()} {' '.join(items[0]).upper()} {filler()}",
        f"{filler()} {', '.join(edited)}",
        f"{filler()} {' '.join(items[2][:8])} {filler()}",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, " ".join(items[3]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (None, None), (9, "a b")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (None, 3)} and found[1, 0] == 1 and 0.7 < found[2, 1] < 1
    assert decontaminate.drop_contaminated(docs, benchmark).count() == 4
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == 7
    assert decontaminate.benchmark_matches(no_docs, benchmark).count() == 0


def test_short_items_with_a_fifth_changed_are_found(spark):
    draw = random.Random(10)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    items = [[word() for _ in range(15)] for _ in range(60)]
    texts = []
    for i, item in enumerate(items):
        changed = {5 * k + draw.randrange(5) for k in range(3)}
        copy = [word() if k in changed else w for k, w in enumerate(item)]
        texts.append(" ".join([*(word() for _ in range(50)), *copy, *(word() for _ in range(50))]))
    texts += [" ".join(item) for item in items[::2]]  # whole copies must not hide the edited ones
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(60)} | {(60 + i, 2 * i) for i in range(30)}


def best_alignment(item, text, penalty=0.5):
    """The best local alignment of an item within a whole text, cell by cell."""
    best, above = 0, [0] * (len(text) + 1)
    for word in item:
        row = [0]
        for j, other in enumerate(text):
            row.append(max(0, above[j] + (1 if word == other else -penalty), above[j + 1] - penalty, row[j] - penalty))
        best, above = max(best, *row), row
    return best / len(item)


def test_scores_equal_a_plain_alignment(spark):
    # made-up texts of few words, so that chance hits and repeats abound; everyday phrases stand in every text
    draw = random.Random(11)
    word = lambda: draw.choice("abcdefghijklmnopqrstuvwxyz") + draw.choice("aeiou")
    phrase = ["which", "of", "the", "following"]
    items = [[*phrase, *(word() for _ in range(draw.randrange(11, 40)))] for _ in range(20)]
    texts = []
    for i in range(120):
        copy = []
        for w in items[i % 20] if i % 3 else []:
            edit = draw.random()
            copy += [word()] if edit < 0.06 else [] if edit < 0.1 else [w, word()] if edit < 0.14 else [w]
        texts.append([*phrase, *(word() for _ in range(60)), *copy, *(word() for _ in range(60)), *phrase * 3])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    plain = {(d, i): best_alignment(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == pytest.approx({pair: score for pair, score in plain.items() if score >= 0.5}) and len(found) > 70


def test_common_phrases_are_no_seeds(spark):
    items = spark.createDataFrame([(1, "which of the following rivers is the longest one in europe today")], "item_id long, text string")
    texts = spark.createDataFrame([("Which of the following is it?",)] * 20 + [("following rivers is",)], "text string")
    search = decontaminate.Search()
    every = decontaminate._item_words(items, search)
    kept = decontaminate.rare_seeds(texts, every, search)
    assert every.select(F.explode("seeds")).count() == 10 and kept.count() == 8


def arc(version, name, records):
    """A made-up legacy archive."""
    extra = " 200 - - 0 f" if version == 2 else ""
    about = f"{version} 0 Example\n".encode()
    out = f"filedesc://{name} 0.0.0.0 19960101000000 text/plain{extra} {len(about)}\n".encode() + about + b"\n"
    for url, date, body in records:
        out += f"{url} 1.2.3.4 {date} text/html{extra} {len(body)}\n".encode() + body + b"\n"
    return out


def test_archives(spark):
    head = b"HTTP/1.0 200 OK\r\nServer: x"
    page = "é".encode() * 600 + b"\r\n\r\nWARC/1.1\r\n"
    files = [
        ("a", arc(1, "a", [("http://x/1", "19990101", head + b"\r\n\r\n" + page), ("http://x/2", "20010101000000", head + b"\r\n\r\n")])),
        ("b", arc(2, "b", [("http://x/3", "20000101000000", head + b"\r\n\r\n" + page), ("http://x/4", "20000101000000", b"\xff\xfe no response")])),
        ("c", None),
    ]
    path = tempfile.mkdtemp(prefix="run-") + "/warc"
    warc.convert(spark.createDataFrame(files, "file_name string, content binary"), path)
    rows = {r["url"][-1]: r for r in warc.read_archives(spark, path).collect()}
    assert {k: r["record_type"] for k, r in rows.items()} == {"1": "revisit", "2": "response", "3": "response", "4": "resource"}
    assert rows["1"]["refers_to"] == rows["3"]["record_id"] and rows["1"]["payload"] is None
    assert rows["1"]["payload_digest"] == rows["3"]["payload_digest"] == hashlib.sha1(page).hexdigest()
    assert rows["1"]["payload_bytes"] == len(page) and bytes(rows["3"]["payload"]) == page
    assert bytes(rows["4"]["payload"]) == b"\xff\xfe no response" and rows["1"]["date"] == "1999-01-01T00:00:00Z"
    packed = b"".join(bytes(r["content"]) for r in spark.read.format("binaryFile").load(path).collect())
    starts = [m.start() for m in re.finditer(rb"\x1f\x8b\x08", packed)]
    alone = [zlib.decompressobj(31).decompress(packed[at:]) for at in starts]  # a reader can start at any record
    assert sum(one.startswith(b"WARC/1.1") and one.endswith(b"\r\n\r\n") for one in alone) == 4
    for broken in (b"http://x 1.2.3.4 2000 text/html 5\nabc", b"no header\n", arc(3, "x", [])):
        with pytest.raises(ValueError):
            list(warc.parse_arc(broken))


def test_packed_and_damaged_archives(spark):
    # made-up archives: packed as a whole, record by record and cut off; one with a wrong length in its middle
    head, good = b"HTTP/1.0 200 OK\r\n\r\n", [(f"http://x/{i}", "20000101", b"HTTP/1.0 200 OK\r\n\r\npage %d" % i) for i in range(3)]
    whole = arc(1, "a", good)
    parts = whole.split(b"\nhttp")
    each = b"".join(gzip.compress(p if i == 0 else b"\nhttp" + p) for i, p in enumerate(parts))
    wrong = whole.replace(b"http://x/1 1.2.3.4 20000101 text/html 25", b"http://x/1 1.2.3.4 20000101 text/html 9925")
    assert wrong != whole
    files = {"whole": gzip.compress(whole), "each": each, "cut": each[:-5], "wrong": wrong}
    path = tempfile.mkdtemp(prefix="run-") + "/warc"
    damaged = warc.convert(spark.createDataFrame(list(files.items()), "file_name string, content binary"), path)
    assert [(r["file_name"], r["position"]) for r in damaged.where("file_name = 'wrong'").collect()] == [("wrong", whole.index(b"http://x/1"))]
    pages = collections.Counter(r["url"][-1] for r in warc.read_archives(spark, path).collect())
    assert pages["0"] == 4 and pages["1"] == 3 and pages["2"] in (3, 4)


def plain_shards(sizes, hashes, limit):
    """Split buckets bit by bit until each fits."""
    waiting, done = [("", [*sizes])], {}
    while waiting:
        name, members = waiting.pop()
        if sum(sizes[m] for m in members) <= limit:
            done |= {m: name for m in members}
            continue
        for bit in "01":
            waiting.append((name + bit, [m for m in members if f"{hashes[m] % 2**64:064b}"[len(name)] == bit]))
    return done


def test_shards_equal_a_split_bit_by_bit(spark):
    draw = random.Random(15)
    rows = [(i, "x" * draw.randrange(1, 400)) for i in range(300)] + [(1000, "y" * 5000), (1001, "z" * 9000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["shard"] for r in sharding.with_shards(df, 2000).collect()}
    hashes = {r[0]: r[1] for r in df.selectExpr("doc_id", "xxhash64(doc_id, text)").collect()}
    assert found.pop(1000) != found.pop(1001)
    assert found == plain_shards({i: len(t) for i, t in rows[:300]}, hashes, 2000)


def test_pipeline(spark, docs, small_dir):
    stored = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs.select("doc_id", "text", "source"), small_dir)
        assert result.columns == ["doc_id", "text", "source"], name
        assert stage(spark, stored.limit(0), small_dir).count() == 0
    pieces = corpus_pipeline.run(spark, small_dir)
    kept = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert 0.6 * stored.count() < len(kept) < stored.count()
