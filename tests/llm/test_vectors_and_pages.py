"""Operators on vectors and web pages against brute-force answers over small rows made up here."""

import base64
import hashlib
import random

import numpy as np
import pytest

from feedloom.llm.url_filter import judge_urls
from feedloom.llm.vectors import near_vectors, top_inner_products
from feedloom.llm.warc import read_warc, write_warc
from feedloom.session import work_folder

VECTORS = "vec_id long, embedding array<float>, label int, node string, length string"
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 24))
    rows = np.repeat(centres, 15, axis=0) + draw.normal(size=(300, 24)) * draw.choice([0, 0.05, 0.1, 0.2], 300)[:, None]
    table = [(i, [float(np.float32(x)) for x in v], i % 2, "n", "l") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None, *[1.0] * 23], [float("inf")] * 24, [1.0, 2.0]]
    return table, table + [(1000 + i, v, 1, "n", "l") for i, v in enumerate(odd)] + [(2000, table[0][1], None, "n", "l")]


def test_links_match_all_pairs(spark, vectors):
    sound, every = vectors
    m, labels = np.array([r[1] for r in sound]), np.array([r[2] for r in sound])
    norm = np.linalg.norm(m, axis=1)
    near = (m @ m.T / np.outer(norm, norm) >= 0.98) & (labels[:, None] == labels)
    reach = np.linalg.matrix_power(near.astype(float), 64) > 0
    expected = {i: (near[i].sum() - 1, int(reach[i].argmax())) for i in range(len(m))} | {r[0]: (0, r[0]) for r in every[len(m) :]}
    found = near_vectors(spark.createDataFrame(every, VECTORS)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected and all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_pairs_and_chains_of_vectors_are_joined(spark):
    """Isolated pairs, chains whose ends are far apart, and a large cluster, all in one block."""
    draw = np.random.default_rng(5)
    starts, turns = draw.normal(size=(60, 24)), draw.normal(size=(60, 24))
    starts /= np.linalg.norm(starts, axis=1, keepdims=True)
    turns -= (turns * starts).sum(axis=1, keepdims=True) * starts
    turns /= np.linalg.norm(turns, axis=1, keepdims=True)
    rows = [np.cos(0.15 * step) * a + np.sin(0.15 * step) * b for i, (a, b) in enumerate(zip(starts, turns)) for step in range(2 if i < 40 else 6)]
    rows += [starts[0] + 0.01 * v for v in draw.normal(size=(30, 24))]
    m = np.array(rows, np.float32)[draw.permutation(len(rows))].astype(float)
    norm = np.linalg.norm(m, axis=1)
    near = m @ m.T / np.outer(norm, norm) >= 0.98
    reach = np.linalg.matrix_power(near.astype(float) / len(m), 12) > 0
    table = spark.createDataFrame([(i, v.tolist(), 1, "n", "l") for i, v in enumerate(m)], VECTORS)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert found == {i: (near[i].sum() - 1, int(reach[i].argmax()), int(reach[i].argmax()) == i) for i in range(len(m))}


def test_search_matches_all_products(spark, vectors):
    sound, every = vectors
    table = spark.createDataFrame(every, VECTORS).where("vec_id < 2000")
    whole = np.floor(np.array([r[1] for r in sound]) * 256).astype(int)
    found = {}
    for r in top_inner_products(table.where("vec_id % 50 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        assert found[q] == [(i, scores[i]) for i in sorted(set(range(300)) - {q}, key=lambda i: (-scores[i], i))[:5]]


def test_queries_are_not_broadcast(spark):
    """Each group of vectors gets a copy of the queries, together too much for one process."""
    table = spark.range(200).selectExpr("id AS vec_id", "array(id * 1000.0D, -1.0D) AS embedding")  # beyond 16 bits
    found = top_inner_products(table.where("vec_id = 50"), table, k=2)
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(i, 256 * 256 * (i * 50 * 1000**2 + 1)) for i in (199, 198)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_vectors_of_an_empty_table(spark):
    table = spark.createDataFrame([], VECTORS)
    assert near_vectors(table).count() == 0 and top_inner_products(table, table).count() == 0


def test_longest_rule_wins(spark):
    urls = {"http://a.example.NET/en/x?q": ("example.net/en/", "allow"), "http://example.net/e": ("net/", "block"), "http://net": (None, "allow"),
            "x://example.com/de/": ("example.com/de/", "block"), "http://notexample.com/de/": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"),
            "http://" + "a." * 5000 + "net/" + "p" * 9000: ("net/", "block")}
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls)] + [(0, "http://a.example.NET/en/x?q", "k")], "page_id long, url string, keys string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls) + 1 and {r.page_id: (r.rule, r.verdict) for r in found} == dict(enumerate(urls.values()))
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls) + 1
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_many_rules_are_exact(spark):
    """Enough keys for several levels of filters."""
    draw = random.Random(2)
    listed = set(draw.sample(range(20_000), 3000))
    pages = spark.createDataFrame([(i, f"http://h{i}.org/") for i in range(20_000)], "page_id long, url string")
    rules = spark.createDataFrame([(f"h{i}.org", "/", "block" if i % 2 else "allow") for i in listed], "host string, path string, verdict string")
    found = judge_urls(pages, rules, otherwise="none").collect()
    assert all(r.verdict == (("block" if r.page_id % 2 else "allow") if r.page_id in listed else "none") for r in found)


def test_archives_round_trip(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x\r\n0\r\n\r\n" * 9000, "same", "same", "same"]
    rows = [(10 - i, f"http://h/{i} \r\n", h, "d") for i, h in enumerate(html)] + [(None, None, "same", "d")]
    folder = work_folder(spark, "test-warc")
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), folder, segment_bytes=1000)
    expected = set()
    for page, _, text, _ in rows:
        payload = (text or "").encode()
        first = min(p for p, _, t, _ in rows if p is not None and (t or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.add((page, len(payload), digest, *(("response", None) if page == first else ("revisit", first))))
    found = read_warc(spark, folder).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected
    assert {bytes(r.payload).decode() for r in found if r.record_type == "response"} == {t or "" for t in html}
