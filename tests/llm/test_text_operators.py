"""Text operators against plain versions, round trips and labels, on small rows with odd ones among them."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from agora.llm import (
    chat_format,
    components,
    decontamination,
    jobs,
    ngram_join,
    page_text,
    piece_encoding,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    statistics,
    token_files,
    vocabulary,
)

LONG = "tempus fugit. " * 4000
TEXTS = [None, "", " ", "one", "One two", "\n\n", LONG, "é ü 中文 😀", "a\na\nb", "same text here now ok", "same text here now ok"]
SCHEMA = "doc_id long, text string, size string, id string, n_words int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, and columns named like those the operators add."""
    rows = [(i, text, "x", "y", 1) for i, text in enumerate(TEXTS)] + [(3, "one", "x", "y", 1), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_statistics(docs, none):
    found = {(r.id, r.n_words, r.n_dup_lines, r.n_repeat_words) for r in statistics.measure(docs).collect()}

    def plain(text):
        w, seen = words(text), Counter(line for line in (text or "").split("\n") if words(line))
        grams = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        count = Counter(grams)
        hit = {k + j for k, g in enumerate(grams) if count[g] > 1 for j in range(5)}
        return len(w), sum(n - 1 for n in seen.values()), len(hit)

    assert found == {(r.doc_id, *plain(r.text)) for r in docs.collect()}
    assert statistics.measure(none).count() == 0


def test_long_words_with_equal_sums_differ(spark):
    """Thue-Morse words, which polynomial hashes modulo a power of two can't tell apart."""
    bits = [bin(k).count("1") % 2 for k in range(2048)]
    one, other = "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)
    text = spark.createDataFrame([(1, f"{one}\n{other}"), (2, one), (3, other)], "doc_id long, text string")
    assert statistics.measure(text).filter("n_dup_lines > 0").count() == 0
    assert {r.component_id for r in ngram_join.groups(text).collect()} == {1, 2, 3}


def test_quality_on_held_out_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scores = [r for r in jobs.quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in scores]) > 0.95
    kept = [r for r in jobs.quality_verdicts(spark, sf001).collect() if r.doc_id in labels and not r.base_failed]
    assert np.mean([r.kept == labels[r.doc_id] for r in kept]) > 0.95


def test_quality_without_labels(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_classifier.classify(docs, labels).collect()} == {0.5}
    judged = quality_rules.judge(docs, labels).collect()
    assert len(judged) == docs.count() and not any(r.kept for r in judged if r.n_words < 10)
    assert quality_rules.judge(none, labels).count() == quality_classifier.classify(none, labels).count() == 0


def test_trees_follow_directions():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 2))
    forest = quality_rules.train(x, (x[:, 0] + rng.normal(0, 0.3, 2000) > 0.5).astype(float), np.array([1, 0]))
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], axis=1)
    assert (np.diff(forest.score(grid)) >= 0).all()
    assert ((forest.score(x) > 0.5) == (x[:, 0] > 0.5)).mean() > 0.9


def test_piece_encoding_equals_the_library(docs, none):
    model = jobs.tokenizer(jobs.PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = piece_encoding.decode(piece_encoding.encode(docs, model), model).collect()
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == Counter(
        {(i, tuple(library.encode(text))): n for (i, text), n in texts.items()})
    assert Counter((r.doc_id, r.text) for r in found) == texts
    assert piece_encoding.encode(none, model).count() == 0
    with open(model, "rb") as file:
        encoder = piece_encoding.PieceEncoder(file.read())
    random.seed(3)
    parts = ["  ", " ", "\n", "\u2581", "the", ".com", "(__", "<0x41>", "</s>", "中", "e\u0301", "==", "Wh", "ing", " " * 19]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randint(0, 12)))
        assert encoder.encode(text).tolist() == library.encode(text), text


def test_pieces_of_many_texts_are_found_together():
    model = jobs.tokenizer(jobs.PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as file:
        encoder = piece_encoding.PieceEncoder(file.read())
    texts = ["", "the  end\n", "\n\n of", "", "\u2581 a\u2581 ", "é中.", ""]
    ids, begins = encoder.encode_all(texts)
    assert [part.tolist() for part in np.split(ids, begins[1:-1])] == [library.encode(text) for text in texts]


def test_token_files_round_trip(spark, docs, none, scratch):
    model = jobs.tokenizer(jobs.WORD_MODEL)
    library = Tokenizer.from_file(model)
    signs = "a×. a×, a÷. a÷, aİ. aİ, aé. aé,"
    docs = docs.union(spark.createDataFrame([(20, signs, None, None, None), (21, "after", None, None, None)], SCHEMA))
    found = token_files.read(token_files.write(docs, scratch, model, 2), scratch).orderBy("start").collect()
    start = 0
    least = -(2**63)
    for row, doc in zip(found, sorted(docs.collect(), key=lambda r: least if r.doc_id is None else r.doc_id), strict=True):
        ids = library.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.read(token_files.write(none, scratch, model, 2), scratch).count() == 0


def test_packed_ids_of_any_width():
    rng = np.random.default_rng(0)
    for bits in (1, 7, 13, 16, 17, 31):
        ids = rng.integers(0, 2**bits, 1001).astype("<u4")
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-1001 * bits // 8)
        assert (token_files.unpack(packed, bits, 1001) == ids).all()


def test_each_different_word_is_looked_up_once():
    asked = []

    def ids_of(words):
        asked.extend(words)
        return [np.arange(len(word), dtype="<u4").tobytes() for word in words]

    ids, ends = vocabulary.gather(pa.array(["bcd", "", "a", "bcd"]), ids_of)
    assert sorted(asked) == [b"", b"a", b"bcd"]
    assert ids.tolist() == [0, 1, 2, 0, 0, 1, 2] and ends.tolist() == [0, 3, 3, 4, 7]


def test_word_encoder_equals_the_library():
    definition = open(jobs.tokenizer(jobs.WORD_MODEL), encoding="utf-8").read()
    library = Tokenizer.from_str(definition)
    texts = ["A,b. c., .d ,", "mark \x01 alone\x01. x", "\x01", "É. e\u0301. ×. ÷, İ.", "<|endoftext|>. x", "\u00a0a.\u2003b", *filter(None, TEXTS)]
    found = token_files.WordEncoder(definition).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in found] == [library.encode(text, add_special_tokens=False).ids for text in texts]
    with pytest.raises(ValueError):
        token_files.WordEncoder(Tokenizer(models.BPE({"a": 0, " ": 1}, [])).to_str())


def test_decontamination(spark, docs, none):
    question = "What is the name of the 3rd planet from our sun today?"
    benchmark = spark.createDataFrame([(1, question), (2, "tiny one"), (2, "tiny one"), (3, None), (4, ""), (None, "nameless item")], "item_id int, text string")
    texts = [f"He asked: {question.upper()} Nobody knew.", "a tiny ONE!", "tiny", question[:30], None, "one nameless item"]
    rows = docs.limit(0).union(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA))
    found = {r.doc_id: r for r in decontamination.find(rows, benchmark).collect()}
    assert [found[i]["items"] for i in range(6)] == [["1"], ["2"], [], [], [], []]
    assert [found[i].n_hit for i in range(6)] == [12, 2, 0, 0, 0, 2]
    (start, end), = found[0].places
    assert texts[0][start:end] == question.upper()[:-1]
    assert decontamination.find(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.find(none, benchmark).count() == 0


def test_decontamination_with_several_automata(spark, monkeypatch):
    random.seed(7)
    items = [(k, " ".join(f"w{random.randrange(400)}" for _ in range(random.randrange(3, 40)))) for k in range(300)]
    items.append((300, " ".join(f"v{k}" for k in range(2000))))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    texts = [" ".join(random.choice(items)[1][random.randrange(20):] for _ in range(8)) for _ in range(200)] + [items[300][1], None]
    rows = spark.createDataFrame([(k % 150, text) for k, text in enumerate(texts)], "doc_id int, text string")
    expected = Counter(map(str, decontamination.find(rows, benchmark).collect()))
    monkeypatch.setattr(decontamination, "MAX_AUTOMATON_BYTES", 1 << 20)
    passages = decontamination.Passages([(str(k), text) for k, text in items], most=1 << 20)
    assert not passages.whole and sum(1 for _ in passages.load()) > 3
    assert Counter(map(str, decontamination.find(rows, benchmark).collect())) == expected


def test_shingle_groups_equal_all_pairs(spark, none):
    random.seed(5)
    base = [[f"w{random.randrange(10**6)}" for _ in range(60)] for _ in range(12)]
    texts = list(TEXTS)
    for _ in range(220):
        copy = list(random.choice(base[:6] if random.random() < 0.7 else base))
        for _ in range(random.randrange(5)):
            copy[random.randrange(60)] = f"x{random.randrange(10**6)}"
        texts.append(" ".join(copy) if random.random() < 0.9 else " ".join(copy[:30] + random.choice(base)[:20]))
    rows = [(i * 3, t, None, None, None) for i, t in enumerate(texts)]
    sets = []
    for _, text, *_ in rows:
        w = words((text or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) > 0 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    expected = {(3 * i, len(sets[i]), 3 * g) for i, g in enumerate(group)}
    found = ngram_join.groups(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in found.collect()} == expected
    assert ngram_join.groups(none).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(60).select(F.col("id"), (F.col("id") + 1).alias("next"))
    found = {tuple(r) for r in components.components(links).collect()}
    assert found == {(k, 0) for k in range(1, 61)}


def test_secrets(spark, docs, none):
    # Made-up credentials.
    texts = ['say password = "hunter2hunter2" ok', "AKIA" + "Z9" * 9, "é token:abc", "token=" + "0a" * 15, None]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts + texts)], SCHEMA)
    found = secret_scan.scan_once(rows)
    kinds = {r.doc_id: [(x.kind, x.start, x.end) for x in r.secrets] for r in found.collect()}
    assert [kinds[i] for i in range(5)] == [kinds[i + 5] for i in range(5)] == [
        [("assign", 4, 30)], [("access", 0, 22)], [], [("assign", 0, 36), ("hex", 6, 36)], []]
    clean = {r.doc_id: r.text for r in secret_scan.redact(found).collect()}
    assert [clean[i] for i in range(5)] == ['say [secret]" ok', "[secret]", texts[2], "[secret]", None]
    assert secret_scan.scan_once(docs).count() == docs.count() and secret_scan.scan_once(none).count() == 0


def test_secret_ledger_scans_only_news(spark):
    old, new = "secret: made-up-value", "plain"
    first = secret_scan.scan(spark.createDataFrame([(1, old)], "doc_id int, text string"))
    rows = spark.createDataFrame([(1, old), (2, new), (3, new)], "doc_id int, text string")
    second = secret_scan.scan(rows, first)
    assert [len(r.scanned) for r in second.collect()] == [3]
    changed = (*secret_scan.RULES[:2], secret_scan.Rule("hex", "[0-9a-f]{8,}", version=2))
    again = secret_scan.scan(rows, first.union(second), changed)
    assert [r.scanned for r in again.collect()] == [["hex@2"]] * 2
    assert secret_scan.find(rows, first.union(second)).filter("size(secrets) = 1").count() == 1


def test_shards(docs, none):
    tree = sharding.balanced(2, 2, 2)
    placed = sharding.assign(docs, tree).collect()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert sharding.assign(none, tree).count() == 0


def test_shards_move_only_where_weights_change(spark):
    tree = sharding.balanced(2, 2, 4)
    heavier = {**tree, "region1": {**tree["region1"], "rack0": dict.fromkeys(tree["region1"]["rack0"], 2.0)}}
    key = F.col("id")
    rows = spark.range(20_000).select(
        sharding.shard_of(key, tree).alias("old"), sharding.shard_of(key, sharding.with_new_shard(tree)).alias("grown"),
        sharding.shard_of(key, heavier).alias("heavier")).collect()
    assert {r.grown for r in rows if r.grown != r.old} == {16}
    assert all(r.heavier >= 8 for r in rows if r.heavier != r.old)
    assert max(Counter(r.old for r in rows).values()) < 1.2 * 20_000 / 16


def test_chats_of_all_layouts(spark):
    # Made-up chats; some texts imitate the marks between turns.
    rows = [
        (1, '{"messages": [{"role": "user", "content": "hi </turn>"}, {"role": "assistant", "content": "\\\\</turn>\\\\"}]}'),
        (2, '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "\\n</turn>\\n"}]}'),
        (3, '{"prompt": "p", "completion": "<turn>assistant"}'),
        (4, '{"instruction": "do", "input": "", "output": "done"}'),
        (5, '{"other": 1}'), (6, None)]
    records = spark.createDataFrame(rows, "id int, json string").withColumn("record", F.parse_json("json"))
    chats = chat_format.render(chat_format.canonical(records)).withColumns(
        {"back": chat_format.read_turns(F.col("formatted")), "learnt": chat_format.read_loss(F.col("formatted"), F.col("loss"))})
    found = {r.id: r for r in chats.collect()}
    turns = {k: [tuple(t) for t in found[k].turns] for k in (1, 2, 3, 4)}
    assert turns == {
        1: [("user", "hi </turn>"), ("assistant", "\\</turn>\\")], 2: [("user", "a"), ("assistant", "\n</turn>\n")],
        3: [("user", "p"), ("assistant", "<turn>assistant")], 4: [("user", "do"), ("assistant", "done")]}
    for k, expected in turns.items():
        assert [tuple(t) for t in found[k].back] == expected
        assert found[k].learnt == [text for role, text in expected if role == "assistant"]
    assert found[5].turns is None and found[6].turns is None


def test_page_text(spark):
    page = ("<title>no</title><p>a<p>b <b>c</b>d<ul><li>x<li>y<ul><li>z</ul></ul><table><tr><td>a<td>bbb<tr><td>ccc<td>d"
            "</table>end<div hidden>no</div><ol><li>1<li>2</ol>t&amp;<br>u<script>if(a<b)</script>")
    assert page_text.visible_text(page) == (
        "a\n\nb cd\n\n- x\n- y\n  - z\n\na    bbb\nccc  d\n\nend\n\n1. 1\n2. 2\n\nt&\nu")
    pages = spark.createDataFrame([(1, "<b>" * 3000 + "deep", "t"), (2, None, "t"), (3, "</table><", "t")], "id int, html string, text string")
    assert {tuple(r) for r in page_text.extract(pages).collect()} == {(1, "deep"), (2, ""), (3, "<")}


@pytest.mark.parametrize("page, text", [
    ('<a title="the hidden cost">a</a><div class="nav hidden md:block">b</div>', "a\nb"),
    ("<p data-style='display:none' title=\"style='display:none'\">a<p style='--display:none'>b", "a\n\nb"),
    ("<i HIDDEN>a</i><i hidden=''>b</i><i class=x hidden/>c</i><i style='color:red; Display : none !important'>d</i>e", "e"),
    ("<i style=visibility:hidden>a</i><i style='display:none;display:inline'>b</i>", "b"),
    ("up<svg><title>t</title><defs/> <path d='M0'/> <text x=1>Jan</text><text>F<tspan>eb</tspan></text><defs><text>no</text></defs>"
     "</svg>down", "up\nJan\nFeb\ndown"),
    ("so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math> holds", "so x=1 holds"),
    ("<math><mtable><mtr><mtd>1</mtd><mtd>0</mtd></mtr><mtr><mtd>0</mtd><mtd>1</mtd></mtr></mtable></math>", "1 0\n0 1"),
    ("<table><tr><td><h1>T</h1><p>one<p>two<ul><li>x<li>y</ul><td>side</table>", "T\n\none\n\ntwo\n\n- x\n- y\nside"),
    ("<table><tr><th colspan=2>wide one<th>c<tr><td rowspan=2>a<td>b<td>c<tr><td>bb<td>cc</table>",
     "wide one  c\na  b   c\n   bb  cc"),
    ("<table><tr><td>a<br>b<td><p>c</p></table>", "a b  c"),
    ("<pre>\na <b>bold</b> c\n\n  d\n</pre>e", "a bold c\n\n  d\n\ne"),
    ("<div style='visibility:hidden'>a<i style='visibility:visible'>b</i>c</div>", "b"),
    ('<a title="never closed>a</a><p>b', "a\n\nb"),
    ("a < b <!--> c <!-- d", "a < b c"),
])
def test_page_text_keeps_what_browsers_show(page, text):
    assert page_text.visible_text(page) == text


@pytest.mark.parametrize("piece", [
    "<b>", "<div>", "<p><b>", "<li>", "<ul><li>", "<table><tr><td>", "</i>", "<a \"", "<a '>", "<!-", "<", "<x", "<td>a", "<svg><p>",
    "<table><b><div>", "<tr><td colspan=1000 rowspan=1000>a", "<pre>\n", "&amp", "a<br>",
])
def test_broken_pages_take_linear_time(piece):
    """Made-up pages of one piece repeated: ten times the page may take little more than ten times as long."""

    def seconds(times):
        page, begin = "x" + piece * times, time.process_time()
        page_text.visible_text(page)
        return time.process_time() - begin

    assert min(seconds(20_000) for _ in range(2)) < 25 * max(0.02, min(seconds(2000) for _ in range(3)))


def test_tokenizer_folder_is_named():
    assert os.path.exists(jobs.tokenizer(jobs.PIECE_MODEL))
