"""The filter audit against filters that are applied one after another."""

import re
from collections import Counter
from itertools import permutations

from agora.llm import filter_audit

GOOD = " ".join(f"w{k}" for k in range(120))
# Made up for the test: each text fails some filters, null and empty ones among them.
ROWS = [
    (1, GOOD, "en"), (2, GOOD, "en"), (3, GOOD, None), (4, None, "en"), (5, "", "en"), (6, "short one", "de"),
    (7, "a " * 200, "de"), (8, GOOD + " #", "de"), (9, GOOD.upper(), "en"), (10, "A B\x0bc", ""), (1, GOOD, "en"),
    (None, GOOD, "en"), (None, "no id $", "en"), (11, "A b\tA b " * 90 + "#", "de"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (7, 1, 0), (7, 0, 0), (8, None, 1), (99, 1, 1)]


def failed(row, rows):
    doc, text = row[0], row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    others = [other[0] for other in rows if (other[1] or "") == text and other[0] is not None]
    return {
        letter for letter, fails in {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": bool(others) and (doc is None or doc > min(others)),
        }.items() if fails
    }


def plain(rows, labels):
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    found, share = {}, Counter()
    for part in {row[2] or "" for row in rows}:
        docs = [(row[0], failed(row, rows)) for row in rows if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d, fails in left if letter in fails]
                left = [(d, fails) for d, fails in left if letter not in fails]
                share[part, letter] += len(gone)
                found[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in fails for _, fails in docs) - len(gone),
                    sum(fails == {letter} for _, fails in docs),
                    sum(d in good for d in gone), sum(d in toxic for d in gone),
                )
    return {key: (*counts, share[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_every_order_equals_filters_in_a_row(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").selectExpr("*", "1 AS mask", "'x' AS id", "0 AS words")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(docs, labels).collect()
    assert len(rows) == 3 * 120 * 5
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in rows} == plain(ROWS, LABELS)
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
    unlabelled = filter_audit.audit(docs, labels.limit(0)).collect()
    assert {(r.good_lost, r.toxic_lost) for r in unlabelled} == {(0, 0)}


def test_neighbour_swaps_reach_every_order_once():
    for size in range(6):
        order = list(range(size))
        seen = [tuple(order)]
        for k in filter_audit.adjacent_swaps(size):
            order[k], order[k + 1] = order[k + 1], order[k]
            seen.append(tuple(order))
        assert len(seen) == len(set(seen)) == len(list(permutations(range(size))))
