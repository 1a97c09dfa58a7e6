"""The text jobs on small tables: every column they promise, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskfold.llm import queries
from tests.llm.test_middle import plain as plain_middle
from tests.llm.test_mixture import plain_targets
from tests.llm.test_simhash import groups, plain_fingerprint
from tests.llm.test_vector_codes import plain as plain_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Invented documents (doc_id, text, source), odd ones and repeated rows among them."""
    own = [f"The {w} boat left  the harbour\nbefore {w} {i} hours\t" for i, w in enumerate("red blue green black white grey".split())]
    return [*((i, text, f"s{i % 4}") for i, text in enumerate(own * 5)), (50, None, None), (51, "", "s1"), (52, " \n", "s1"),
            (53, "a <P> b", "s2"), (54, "x" * 300 + " é 𝒳", "s3"), (55, own[0], "s0"), (55, own[0], "s0")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    random = np.random.default_rng(1)
    vectors = [(i, (random.random(64) * 2 - 1).tolist(), i % 3 or None) for i in range(120)]
    vectors += [(200, None, 1), (201, [float("nan")] * 64, 1), (202, [None] * 64, 2), (203, [float("inf")] * 64, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_compressed_vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 200").orderBy("vec_id").collect()
    vectors = np.floor(4096 * np.array([r["embedding"] for r in rows])).astype(np.int64)
    codes, error, books = plain_codes(vectors, 8, 16, 6)
    digest = sha(",".join(str(x) for book in books for x in book.ravel().tolist()))
    labels = [r["label"] for r in rows]
    want = [(i, "".join(f"{c:02x}" for c in code), e, sum(x for x, label in zip(error, labels) if label == labels[i]), digest)
            for i, (code, e) in enumerate(zip(codes, error))]
    assert sorted(map(tuple, queries.compressed_vectors(spark, folder).collect())) == want


def test_middle_filled(spark, folder, texts):
    want = [(i, *(made := plain_middle(i, text))[:4], sha(made[4]), sha(text or "")) for i, text, _ in texts]
    assert sorted(map(repr, map(tuple, queries.middle_filled(spark, folder).collect()))) == sorted(map(repr, want))


def test_mixed_sources(spark, folder, texts):
    words = [(i, len(WORD.findall(text or "")), source) for i, text, source in texts]
    total = {s: sum(n for _, n, source in words if source == s) for _, _, s in words}
    target = plain_targets(total)
    got = queries.mixed_sources(spark, folder).collect()
    assert sorted(repr((r["doc_id"], r["size"], r["source"])) for r in got) == sorted(map(repr, words))
    for s, size in total.items():
        own = [r for r in got if r["source"] == s]
        assert {r["source_size"] for r in own} == {size} and own[0]["target"] == pytest.approx(target[s])
        assert all(r["taken"] == r["copies"] * r["size"] <= 3 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - target[s]) <= 6


def test_packed_sequences(spark, folder, texts, tmp_path):
    """Token ids are those of the tokenizer, also where a text names its special token."""
    extra = [(70, "a <|endoftext|> b<|endoftext|>", None), (71, "word " * 2000, None)]
    spark.createDataFrame(texts + extra, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for i, text, _ in texts + extra:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        want += [(i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == sorted(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024 and len(ends) <= 4


def test_document_shards(spark, folder, texts):
    got = queries.document_shards(spark, folder).collect()
    want = [(i, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text, _ in texts]
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == sorted(want)
    assert {(r["law"], r["grown_shard"]) for r in got} == {("bytes", None)}
    places = sorted((r["shard"], r["slot"]) for r in got)
    assert all(b == (a[0], a[1] + 1) or (b[1] == 0 and b[0] > a[0]) for a, b in zip([(-1, 0), *places], places))


def test_near_duplicate_groups(spark, folder, texts):
    got = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in queries.near_duplicate_groups(spark, folder).collect()}
    prints = {(i, f"{plain_fingerprint(text):016x}") for i, text, _ in texts}
    assert set(got) == prints
    group = groups({int(p, 16) for _, p in prints}, 2)
    for (i, p), first in got.items():
        assert first == min(j for j, q in prints if group[int(q, 16)] == group[int(p, 16)])


def test_personal_data(spark, tmp_path):
    # made-up identifiers, plain and disguised
    texts = [(1, "mail a.b@example.org or call +49 (30) 1234-5678"), (2, "card 4111 1111 1111 1111, not 4111 1111 1111 1112"),
             (3, "host 10.0.0.255 but not 10.0.0.256; ann at example dot org"), (4, None), (4, "é x@y.de")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = {(1, 1, 0, 0, 1, sha("email:5:20,phone:29:47")), (2, 0, 0, 1, 0, sha("card:5:24")), (3, 0, 1, 0, 0, sha("ip:5:15")),
            (4, 0, 0, 0, 0, sha("")), (4, 1, 0, 0, 0, sha("email:2:8"))}
    got = queries.personal_data(spark, str(tmp_path)).collect()
    assert {tuple(r)[:6] for r in got} == want
    assert {r["spans"] for r in got if r["doc_id"] == 3} == {"email:36:58,ip:5:15"}


def test_url_verdicts(spark, tmp_path):
    urls = ["http://Example.com/en/x?q", "https://www.example.com/en/#a", "http://a.net/es/", "http://net/fr", "x.com/", None, "ftp://b.com?/en/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, queries.url_verdicts(spark, str(tmp_path)).select("page_id", "host", "path", "rule", "verdict").collect())) == [
        (0, "example.com", "/en/x", "example.com/en/", "block"), (1, "www.example.com", "/en/", "www.example.com/en/", "allow"),
        (2, "a.net", "/es/", "net/es/", "block"), (3, "net", "/fr", None, "allow"), (4, "", "", None, "allow"),
        (5, "", "", None, "allow"), (6, "b.com", "", None, "allow")]


def test_text_probabilities_and_quality(spark, folder, texts):
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.mode(
        "overwrite").parquet(f"{folder}/labels.parquet")
    fold = lambda i, n: zlib.crc32(str(i).encode()) % n == 1
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or "")), ""] for i, text, _ in texts}
    learned = Counter(t for i, _, _ in texts if not fold(i, 5) for t in tokens[i])
    total = learned.total()
    got = queries.text_probabilities(spark, folder).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _, _ in texts)
    for r in got:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((learned[t] + 0.5) / (total + 0.5 * (len(learned) + 1))) for t in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            fold(r["doc_id"], 5), len(own), sum(t in learned for t in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    scored = queries.document_quality(spark, folder).collect()
    assert sorted(r["doc_id"] for r in scored) == sorted(i for i, _, _ in texts)
    assert all(r["held_out"] == fold(r["doc_id"], 3) and r["predicted"] == (r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in scored)


def test_benchmark_passages(spark, tmp_path):
    # invented texts; item 12 is shorter than a window
    ten = "one two three four five six seven eight nine ten"
    docs = [(1, f"so: {ten.upper()}, eleven"), (2, "tiny ITEM; tiny item"), (3, None), (4, ten[4:])]
    items = [(12, "tiny item"), (7, f"{ten} eleven"), (9, ""), (None, ten)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(tuple(r)[:6] for r in queries.benchmark_passages(spark, str(tmp_path)).collect())
    assert got == [(1, 12, 11, 1, sha("7"), True), (2, 4, 4, 1, sha("12"), True), (3, 0, 0, 0, sha(""), False), (4, 9, 0, 0, sha(""), False)]


def test_nearest_vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 200").orderBy("vec_id").collect()
    x = np.floor(256 * np.array([r["embedding"] for r in rows])).astype(np.int64)
    want = []
    for q in range(0, 120, 50):
        best = sorted((-int(x[q] @ v), i) for i, v in enumerate(x) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r)[:4] for r in queries.nearest_vectors(spark, folder).collect()) == want
