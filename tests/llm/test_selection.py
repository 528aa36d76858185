"""Filter audits and importance resampling compared with plain versions that go document by document."""

import hashlib
import math
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

from pyspark.sql import functions as F

from tierflow.llm import filter_audit, importance

DOCS = "doc_id long, text string, source string, n_words string"  # n_words clashes with a column of the result
BUCKETS = 500


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, source, "x") for i, text, source in rows], DOCS)


def _labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def _audit(spark, rows, labels=()):
    checks = [F.char_length("text") < 10, F.col("text").rlike("#")]
    return filter_audit.audit(filter_audit.failure_patterns(_docs(spark, rows), _labels(spark, labels), checks), "SHR")


def test_every_order_of_the_filters_equals_filtering_one_by_one(spark):
    rows = [(1, "short", "a"), (2, "short", "b"), (3, "long enough text", "a"), (4, "long enough text", "a"), (5, "#", None)]
    rows += [(6, None, None), (7, "", "a"), (8, "long enough # text", "b"), (9, "word " * 30_000, "b"), (10, "word " * 30_000, "b"), (11, "#", "a")]
    labels = {1: (1, 0), 3: (1, None), 4: (1, 1), 5: (0, 1), 8: (None, 1), 11: (1, 1), 99: (1, 1)}
    got = {tuple(row)[:3]: tuple(row)[3:] for row in _audit(spark, rows, [(i, *x) for i, x in labels.items()]).collect()}

    first = {}
    for i, text, _ in rows:
        first.setdefault(text or "", i)
    fails = {
        "S": lambda i, text: len(text) < 10,
        "H": lambda i, text: "#" in text,
        "R": lambda i, text: first[text] < i,
    }
    want = {}
    for part in ("", "a", "b"):
        docs = [(i, text or "") for i, text, source in rows if (source or "") == part]
        removed_by = Counter()
        for order in permutations("SHR"):
            left = docs
            for k, name in enumerate(order):
                out = [d for d in left if fails[name](*d)]
                before = [d for d in docs if d not in left and fails[name](*d)]
                only = [d for d in docs if [f for f in fails if fails[f](*d)] == [name]]
                left = [d for d in left if d not in out]
                removed_by[name] += len(out)
                marked = [sum(labels.get(i, (0, 0))[m] == 1 for i, _ in out) for m in (0, 1)]
                want[part, "".join(order), k + 1] = (len(left), len(out), len(before), len(only), *marked)
        for (p, order, step), found in want.items():
            if p == part:
                want[p, order, step] = (*found, removed_by[order[step - 1]])
    assert got == want


def test_orders_through_the_lattice_count_all_orders():
    through = filter_audit.orders_through(5)
    assert sum(n for (state, _), n in through.items() if state == 0) == math.factorial(5)
    assert through[0b00011, 4] == 2 * 2


def test_an_audit_of_nothing_is_empty_and_repeated_rows_count(spark):
    assert _audit(spark, []).count() == 0
    rows = _audit(spark, [(1, "long enough text", "a")] * 3).where("filter_order = 'RSH' AND step = 1").collect()
    assert [(row.kept, row.removed) for row in rows] == [(1, 2)]


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _weights(rows, target, longest):
    bucket = lambda feature: crc32(feature.encode()) % BUCKETS
    corpus, wanted = (Counter(bucket(f) for text in texts for f in _features(text, longest)) for texts in ([r[1] for r in rows], target))
    of_corpus, of_target = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (of_corpus + BUCKETS) / ((corpus[b] + 1) * (of_target + BUCKETS))))
    found = [(i, _features(text, longest)) for i, text, _ in rows]
    return sorted((i, len(f), sum(gain(bucket(x)) for x in f)) for i, f in found)


ODD = [
    (1, "One line\nand the next\nOne line", "a"),
    (2, "One line\n\n\nÄpfel, ÄPFEL 3,14\nx\ny\nz", None),
    (3, None, "a"),
    (4, "", "a"),
    (4, "one line", "a"),
    (4, "one line", "a"),
    (5, "One line\n" * 3_000, "b"),
    (6, "\n" + "word " * 20_000, "b"),
]


def test_weights_equal_those_counted_document_by_document(spark):
    target = ["one line of the target", "and the\nnext one", None]
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    for longest in (1, 3):
        got = importance.importance(_docs(spark, ODD), benchmark, BUCKETS, longest)
        assert sorted(tuple(row) for row in got.select("doc_id", "n_features", "weight").collect()) == _weights(ODD, target, longest)


def test_an_empty_corpus_or_target_is_no_error(spark):
    nothing = spark.createDataFrame([], "text string")
    assert importance.draw(importance.importance(_docs(spark, []), nothing), 10).count() == 0
    assert importance.importance(_docs(spark, ODD), nothing).count() == len(ODD)


def test_the_highest_scores_are_drawn_in_order(spark):
    weighted = spark.createDataFrame([(i, 15 + i % 10, i, 7 * i % 50) for i in range(2_000)], "doc_id long, n_words long, n_features long, weight long")
    rows = importance.draw(weighted.repartition(7), percent=10).collect()
    for row in rows:
        chance = (int(hashlib.sha256(f"2024:{row.doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        assert row.score == row.weight + math.floor(-1000 * math.log(-math.log(chance)))
    eligible = sorted((-row.score, row.doc_id) for row in rows if row.n_words >= 20)
    drawn = sorted((row.rank, row.doc_id) for row in rows if row["rank"] is not None)
    assert drawn == [(k + 1, i) for k, (_, i) in enumerate(eligible[: len(eligible) // 10])]
    assert len(rows) == 2_000
