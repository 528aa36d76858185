"""Trust and distrust between hosts compared with a plain matrix version, and in tables of different sizes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierflow.llm import url_trust

LINKS = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "bad"), ("d", "c"), ("bad", "d"), ("e", "e")]
PAGES = [("a", "allow"), ("a", "allow"), ("bad", "block"), ("c", None), ("e", "block")]


def _flow(seeds, weights):
    scores = seeds * (1 - url_trust.DAMPING)
    for _ in range(500):
        scores = (1 - url_trust.DAMPING) * seeds + url_trust.DAMPING * weights @ scores
    return scores


def test_scores_equal_page_rank_from_the_seeds(spark):
    found = url_trust.host_scores(spark.createDataFrame(PAGES, "host string, verdict string"), spark.createDataFrame(LINKS, "host string, target string"))
    got = {row.host: (row.trust, row.distrust) for row in found.collect()}
    names = sorted(got)
    assert names == ["a", "b", "bad", "c", "d", "e"]
    count = np.zeros((6, 6))
    for host, target in LINKS:
        if host != target:
            count[names.index(target), names.index(host)] += 1
    forward = count / np.maximum(count.sum(0), 1)
    backward = (count.T / np.maximum(count.sum(1), 1)).copy()
    trust = _flow(np.array([1.0, 0, 0, 0, 0, 0]), forward)
    distrust = _flow(np.array([0, 0, 0.5, 0, 0, 0.5]), backward)
    for i, name in enumerate(names):
        assert got[name] == pytest.approx((trust[i], distrust[i]), rel=0.1, abs=1e-12)


@pytest.mark.parametrize("others", [0, 200_000])
def test_blocked_hosts_without_links_do_not_shorten_a_chain(spark, others):
    html = lambda target: f'<a href="http://{target}/">'
    chain = [(i, f"http://h{i}.com:8080/", html(f"h{i + 1}.com")) for i in range(5)] + [(5, "http://h5.com/", html("bad.net")), (6, "http://bad.net/", None)]
    pages = spark.createDataFrame(chain, "page_id long, url string, html string")
    more = spark.range(100, 100 + others).select(F.col("id").alias("page_id"), F.concat(F.lit("http://x"), "id", F.lit(".net/")).alias("url"), F.lit("").alias("html"))
    judged = url_trust.judge_urls(pages.union(more), [url_trust.Rule("block", "net", "/")]).where("page_id < 100").collect()
    assert {row.page_id: row.verdict for row in judged} == dict.fromkeys(range(7), "block")
