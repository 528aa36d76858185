import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tierflow.llm import fingerprints, personal_data, quality, queries, url_trust
from tierflow.llm.url_trust import Rule


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_likeness_and_merge(spark):
    a = " ".join(f"w{i}" for i in range(4_000))
    b = " ".join(f"w{i}" for i in range(2_000, 6_000))
    row = (
        spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, both string")
        .select(*(fingerprints.sketch(F.col(c)).alias(c) for c in ("a", "b", "both")))
        .select("*", fingerprints.likeness(F.col("a"), F.col("b")).alias("likeness"), fingerprints.containment(F.col("a"), F.col("both")).alias("containment"))
        .first()
    )
    assert row.likeness == pytest.approx(1 / 3, abs=0.06)
    assert row.containment == 1
    assert len(set(row.both) - set(row.a) - set(row.b)) <= 4  # shingles across the seam


def test_next_row_follows_the_ids_and_wraps(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "NEIGHBOURHOOD", 7)
    ids = [None, *range(0, 300, 3)]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r.next.text for r in fingerprints.with_next(docs, "doc_id", ["text"]).collect()}
    assert found == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}


def test_fingerprints_of_edited_texts_equal_a_plain_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fingerprints, "NEIGHBOURHOOD", 3)
    rng = random.Random(2)
    texts = [None, "", " ", "é" * 9, *(" ".join(rng.choices("abcdefghij", k=n)) for n in (3, 4, 5, 900, 901, 20_000))]
    rows = [(7 * i, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, next string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    likeness = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for i, text in enumerate(text or "" for text in texts):
        following = texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        row = found[7 * i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        if len(text) > 1_000:
            assert row.near_edited == pytest.approx(likeness(shingles(text), shingles(edited)), abs=0.06)
    assert len(found) == len(texts) and found[0].fingerprint == found[7].fingerprint == ""
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.document_fingerprints(spark, f"{tmp_path}/none").count() == 0


# Invented addresses and numbers.
PRIVATE = [
    None,
    "",
    "write to a.b@mail.example.com.x_y@z.org or c@d",
    "hosts 10.0.0.1, 300.1.1.1, 1.2.3.4.5.6.7.8 and 010.0.0.1",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 é 5500005555555559",
    "ring +1 (403) 555-9312 or +12 3",
    "a" * 50_000 + "@" + "b." * 20_000 + "c " + "1." * 30_000,
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_base_spans_equal_the_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PRIVATE)], "doc_id long, text string, spans string")
    found = personal_data.find(docs)
    checks = {"email": lambda v: True, "ip": lambda v: all(int(x) < 256 for x in v.split(".")), "phone": lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15}
    for row in found.collect():
        text = PRIVATE[row.doc_id] or ""
        if len(text) < 1_000:
            for kind, pattern in PLAIN.items():
                spans = [(s.start, s.end) for s in row.base if s.kind == kind]
                assert spans == [m.span() for m in re.finditer(pattern, text) if checks[kind](m[0])]
    cards = [[text[s.start : s.end] for s in row.base if s.kind == "card"] for row in found.collect() if (text := PRIVATE[row.doc_id] or "")]
    assert [c for found in cards for c in found] == ["4111 1111 1111 1111", "5500005555555559"]
    clean = [r[0] for r in found.select(personal_data.redacted(F.col("text"), F.col("spans"))).collect()]
    assert clean[0] is None and clean[1] == "" and clean[5] == "ring [PHONE] or +12 3"


def test_other_notations_are_accepted_by_format_and_context(spark):
    texts = ["call (403) 555-9312 now", "mail ann (at) example (dot) com", "pages 1990-1995 of 20", "order 123-456-789 came", "on 12.05.2020 we"]
    rows = personal_data.find(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[s.kind for s in r.spans] for r in rows] == [["phone"], ["email"], [], [], []]


def test_quality_is_learned_and_places_matter(spark):
    good = lambda i: f"The {i} people of the town went to see what had been built there, and they liked it."
    junk = lambda i: f"buy {i} *** $$$ ### buy buy buy buy %%% @@@ ||| buy"
    rows = [(i, good(i) if i % 3 else junk(i), "s" if i % 2 else None, "en") for i in range(600)] + [(600, None, "s", None), (None, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    found = quality.quality(docs, labels).collect()
    assert len(found) == len(rows)
    held_out = [r for r in found if r.doc_id is not None and 300 <= r.doc_id < 600]
    assert all(r.keep == bool(r.doc_id % 3) for r in held_out)
    assert all(0 < r.quality < 1 for r in found)
    assert all(r.keep for r in quality.quality(docs, labels.where("false")).collect())


def test_sparse_places_are_drawn_to_their_parents(spark):
    rows = [("a", "x", 0.9)] * 500 + [("b", "x", 0.1)] * 500 + [("b", "y", 0.9)] + [("c", "x", 0.9)]
    rates = {(r.host, r.path): r for r in quality.place_rates(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert rates["a", "x"].path_rate > 0.85 and rates["b", "x"].path_rate < 0.15
    assert rates["b", "y"].path_rate < 0.9
    assert 0.5 < rates["c", "x"].host_rate < 0.9


RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "bad.org", "/"), Rule("allow", "good.org", "/")]


def test_urls_follow_the_longest_rule_or_their_hosts_links(spark):
    pages = [
        (1, "http://www.Example.NET/en/1?x", None),
        (2, "https://example.net/de/", ""),
        (3, None, "<a href='http://bad.org/'>"),
        (4, "no address", None),
        (5, "http://bad.org/x", "<a href=/home>"),
        (6, "http://good.org/", '<a href="https://friend.com/a">'),
        (7, "http://friend.com/b", None),
        (8, "http://spam.com/", '<a href="//BAD.org/y"><a href="/z">'),
        (9, "http://notnet/", None),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()}
    assert found == {
        1: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("example.net", "/de/", "net/", "block"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("bad.org", "/x", "bad.org/", "block"),
        6: ("good.org", "/", "good.org/", "allow"),
        7: ("friend.com", "/b", None, "allow"),
        8: ("spam.com", "/", None, "block"),
        9: ("notnet", "/", None, "allow"),
    }
