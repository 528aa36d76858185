import random

import numpy as np
import pytest

from tierflow.llm import embeddings, passages, simhash
from tierflow.llm.components import connected_components


def components_of(nodes, linked):
    """By brute force: the least node that each can reach."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, 101 + i) for i in range(50)]
    found = connected_components(spark.createDataFrame(chain + hub + [(7, 7), (1, 0)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {n: 0 if n < 100 else 100 for n in [*range(41), *range(100, 151)]}


def test_simhash_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    texts = {0: None, 1: "", 2: " \t ", 3: "One two", 4: "one  TWO"}
    for i in range(5, 60, 3):
        base = [rng.choice(words) for _ in range(300)]
        texts |= {i: " ".join(base), i + 1: " ".join([*base, "x"]), i + 2: " ".join([*base[:-2], "y"])}
    docs = spark.createDataFrame([(*row, 1) for row in texts.items()], "doc_id long, text string, component_id int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.simhash(text or "", 3) % (1 << 64) for i, text in texts.items()}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    expected = components_of(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert expected[2] == 0 and expected[4] == 3
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_embedding_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 64))
    vectors = [c + rng.normal(0, s, 64) for c in centres for s in (0, 0.05, 0.12, 0.2)]
    rows = [(i, v.astype(np.float32).tolist(), i % 3 // 2) for i, v in enumerate(vectors)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 64, 0), (203, [float("nan")] * 64, 0), (204, [None] * 64, 0), (205, rows[0][1], None)]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    sound = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, label in rows if i < 201}
    label = {i: label for i, _, label in rows}
    linked = lambda a, b: a in sound and b in sound and label[a] == label[b] and sound[a] @ sound[b] >= 0.98
    expected = components_of(list(found), linked)
    links = {a: sum(a != b and linked(a, b) for b in found) for a in found}
    assert sum(links.values()) > 40
    assert {i: r.n_links for i, r in found.items()} == links
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


@pytest.mark.parametrize("vectors", [1_000, 50_000, 100_000_000])
def test_vectors_at_the_least_cosine_share_a_filter_in_tables_of_any_size(vectors):
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a, other = unit(rng.standard_normal((1_000, 64))), rng.standard_normal((1_000, 64))
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * unit(other - (other * a).sum(1, keepdims=True) * a)
    codes = embeddings.filter_codes(64, embeddings.codes_for(vectors))
    passed = [embeddings.filters_of(x, *codes) for x in (a, b)]
    assert sum(not set(x).isdisjoint(y) for x, y in zip(*passed)) >= 990
    assert sum(map(len, passed[0])) < 40 * len(a)


def test_shared_passages_are_found_and_cut_from_later_documents(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared, short = prose(60), prose(30)
    edited = shared.split()
    edited[30] = "other"
    texts = {
        1: f"{prose(80)} {shared} {prose(20)}",
        2: f"{prose(10)}\n{shared.upper()}  {prose(90)}",
        3: f"{prose(70)} {' '.join(edited)} {prose(70)}",
        4: f"{prose(70)} {short}",
        5: f"{prose(70)} {short}",
        6: None,
        7: "",
        8: shared,
    }
    docs = spark.createDataFrame([(*row, 0) for row in texts.items()], "doc_id long, text string, start int")
    found = {r.doc_id: (r.source_id, r.start, r.end) for r in passages.repeated_passages(docs).collect()}
    assert found == {2: (1, 10, 70), 3: (1, 70, 130), 8: (1, 0, 60)}
    left = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert left.keys() == texts.keys() - {8}
    assert all(left[i] == texts[i] for i in (1, 4, 5, 6, 7))
    assert left[2].split() == texts[2].split()[:10] + texts[2].split()[70:]


def test_passages_are_found_behind_a_line_that_earlier_documents_have(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    texts, expected = {}, {}
    for i in range(0, 400, 10):
        line, other = prose(30), prose(30)
        shared = f"{line} {other}"
        edited = shared.split()
        edited[45] = "other"
        texts |= {i: f"{prose(40)} {line} {prose(40)}", i + 1: f"{prose(40)} {other} {prose(40)}"}
        texts |= {i + 2: f"{prose(20)} {shared} {prose(20)}", i + 3: f"{prose(30)} {shared} {prose(9)}", i + 4: f"{prose(5)} {' '.join(edited)} {prose(50)}"}
        expected |= {i + 3: (i + 2, 30, 90), i + 4: (i + 2, 5, 65)}
    found = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.source_id, r.start, r.end) for r in found} == expected


def test_repeated_words_keep_the_window_tree_shallow():
    hashes = np.zeros(100_000, np.uint64)
    assert 0 < len(list(passages.compact_windows(hashes, 46))) < 5_000


def test_short_passages_with_a_changed_word_nearly_always_share_a_least_hash():
    rng = np.random.default_rng(9)

    def keys(codes):
        for seed in passages._SEEDS:
            hashes = (passages.shingle_hashes(codes) ^ seed) * passages._ODD
            yield from (int(hashes[at]) for at, _, _ in passages.compact_windows(hashes, 46))

    missed = 0
    for _ in range(2_000):
        codes = rng.integers(0, 1 << 16, 60).astype("<u2")
        edited = codes.copy()
        edited[rng.integers(10, 50)] += 1
        missed += set(keys(codes)).isdisjoint(keys(edited))
    assert missed < 10
