"""Importance resampling against a plain count of n-grams, and its hash functions against their libraries."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from agora.llm import resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)], len(words)


def plain(rows, target):
    def counts(texts):
        return Counter(zlib.crc32(g.encode()) % 10000 for text in texts for g in features(text)[0])

    s, t = counts(text for _, text in rows), counts(target)
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10000) / ((s[b] + 1) * (t_all + 10000)))) for b in range(10000)]
    found, fit = [], []
    for doc, text in rows:
        grams, words = features(text)
        weight = sum(gain[zlib.crc32(g.encode()) % 10000] for g in grams)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append((doc, len(grams), weight, score))
        if words >= 20:
            fit.append((-score, doc is None, doc or 0))
    ranks = {doc: rank for rank, (_, _, doc) in enumerate(sorted(fit)[: 5 * len(fit) // 100], 1)}
    return Counter((*row, ranks.get(row[0])) for row in found)


def test_scores_and_ranks_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", 50)
    rng = random.Random(5)
    words = ["alpha", "Beta", "ü", "中文", "x1", "gamma-ray", "of", "the", "ANTIDISESTABLISHMENTARIANISM", "z" * 70]
    rows = [(k, " ".join(rng.choices(words, k=rng.randrange(45)))) for k in range(200)]
    rows += [(900, None), (901, ""), (902, " .,"), (903, "one"), (904, "One, two"), (905, "the of " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS weight", "1 AS _fit")
    target = ["the of the x1", "Gamma ray, the beta", None, ""]
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    drawn = resampling.resample(docs, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
    assert Counter(map(tuple, drawn.collect())) == plain(rows, target)
    assert resampling.resample(docs.limit(0), benchmark).count() == 0


def test_equal_rows_take_ranks_of_their_own(spark):
    text = "many words of one text " * 5
    docs = spark.createDataFrame([(k // 2, text) for k in range(80)] + [(None, text)], "doc_id long, text string")
    drawn = resampling.resample(docs, docs.limit(0)).filter("rank IS NOT NULL").collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3, 4]
    best = {}
    for row in drawn:
        best.setdefault(row.score, []).append(row.doc_id)
    assert all(len(set(ids)) == 1 for ids in best.values())


def test_hashes_of_all_lengths():
    rng = random.Random(1)
    words = [bytes(rng.choices(range(97, 123), k=k % 70 + 1)) for k in range(300)] * 2
    starts = np.cumsum([0] + [len(word) + 1 for word in words])[:-1]
    sizes = np.array([len(word) for word in words])
    line = resampling.Line(b" ".join(words) + b" ")
    assert line.hashes(starts, sizes).tolist() == [xxhash.xxh64_intdigest(word) for word in words]
    assert line.checksums(starts, sizes).tolist() == [zlib.crc32(word) for word in words]


def test_equal_hashes_of_different_words_stay_apart(monkeypatch):
    monkeypatch.setattr(resampling.Line, "hashes", lambda self, starts, sizes: np.full(len(starts), 7, np.uint64))
    found = Counter()
    for _, grams in resampling.grams(["a b a b c", "abcdefgh1 abcdefgh2 abcdefgh1"]):
        found.update(grams.count[grams.count > 0].tolist())
    distinct = Counter(features("a b a b c")[0] + features("abcdefgh1 abcdefgh2 abcdefgh1")[0])
    assert found == Counter(distinct.values())
