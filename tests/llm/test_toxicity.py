"""The toxicity classifier on made-up sentences; the insults in them are made up for the test, too."""

import random

import pytest

from tierflow.llm import toxicity

PLAIN = "the a river runs past old mill where people bake bread every morning and children play until evening bells ring".split()
INSULTS = ["blorfnik", "zwackling", "grumpfoon"]


def _text(rng, toxic):
    lines = [" ".join(rng.choices(PLAIN, k=rng.randint(5, 15))) for _ in range(rng.randint(2, 8))]
    if toxic:
        lines[rng.randrange(len(lines))] += f" you {rng.choice(INSULTS)}{rng.choice(['', 's', 'ish', 'en', ','])} there"
    return ". ".join(lines)


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, i % 4 == 0), i % 4 == 0) for i in range(600)]
    extra = {
        1001: "people bake bread you b l o r f n i k there",
        1002: "people bake bread you b-l-o-r-f-n-i-k there",
        1003: "people bake bread you zwackxling there",
        1004: "people bake bread every morning",
        1005: None,
        1006: "",
        1007: "the river runs " * 20_000,
        1008: "ab" * 50_000,
    }
    docs = [(i, text, 9) for i, text, _ in rows] + [(i, text, 9) for i, text in extra.items()] + [(1004, extra[1004], 9)]
    labels = [(i, int(toxic)) for i, _, toxic in rows if i % 5] + [(5000, 1), (None, 1), (7, None)]
    found = toxicity.toxicity(
        spark.createDataFrame(docs, "doc_id long, text string, score long"),  # score clashes with the result's column
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    ).collect()
    assert len(found) == len(docs)
    return {row.doc_id: row.score for row in found}


def test_held_out_documents_are_told_apart(scores):
    held_out = [i for i in range(600) if i % 5 == 0]
    right = sum((scores[i] >= 0.5) == (i % 4 == 0) for i in held_out)
    assert right >= 0.97 * len(held_out)


def test_gaps_and_inserted_characters_do_not_hide_insults(scores):
    assert min(scores[i] for i in (1001, 1002, 1003)) >= 0.5
    assert max(scores[i] for i in (1004, 1005, 1006, 1007, 1008)) < 0.5


def test_without_both_kinds_of_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        found = toxicity.toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
        assert [row.score for row in found] == [0.0, 0.0]
    nothing = docs.where("doc_id > 5")
    assert toxicity.toxicity(nothing, spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")).count() == 0


def brute_force_subsequences(word):
    word, found = f"^{word}", {}
    for i in range(len(word)):
        for k in range(i + 2, min(i + 5, len(word))):
            for j in range(i + 1, k):
                key = word[i] + word[j] + word[k]
                found[key] = max(found.get(key, 0), toxicity.DECAY ** (k - i - 2))
    return found


def test_the_kernel_equals_counting_subsequences():
    landmarks, words = ("blorfnik", "zwack", "aaaa"), ["blorfniks", "bloxrfnik", "zwickzwack", "a", "", "aaaaaa"]
    got = toxicity.Landmarks(landmarks).alike(words)
    for i, word in enumerate(words):
        for k, landmark in enumerate(landmarks):
            own, other = map(brute_force_subsequences, (word, landmark))
            alike = sum(w * own.get(key, 0) for key, w in other.items()) / sum(w * w for w in other.values())
            assert got[i, k] == pytest.approx(alike**3 if alike >= toxicity.LEAST_ALIKE else 0, abs=1e-5)
