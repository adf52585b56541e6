"""Graph jobs against brute-force computations on small graphs."""

from __future__ import annotations

import numpy as np

from tests.builders import T0, page, wiki_of
from wikimaint.operators import graph
from wikimaint.operators.graph import pagerank
from wikimaint.plans import graphs


def _cat_wiki(spark, edges):
    names = sorted({n for e in edges for n in e})
    ids = {n: i + 1 for i, n in enumerate(names)}
    pages = [page(ids[n], 14, n) for n in names]
    links = [(ids[child], parent, "subcat", T0) for parent, child in edges]
    links.append((ids[names[0]], "Elsewhere", "page", T0))
    return wiki_of(spark, wiki_page=pages, category_link=links)


EDGES = [("Root", "A"), ("A", "B"), ("B", "C"), ("C", "A"), ("Root", "C"), ("C", "Root"),
         ("D", "D"), ("E", "F")]


def test_descendants_and_cycles(spark):
    w = _cat_wiki(spark, EDGES)
    got = {r.category: r.depth for r in graphs.category_descendants(w, "Root").collect()}
    assert got == {"A": 1, "C": 1, "B": 2}
    cycles = {r.category: r.cycle_length for r in graphs.category_cycles(w).collect()}
    assert cycles == {"Root": 2, "A": 3, "B": 3, "C": 2, "D": 1}


def test_cycles_and_trees_take_few_rounds_on_long_paths(spark, monkeypatch):
    """A path of 80 categories that ends in a ring of 30 with a short cut."""
    path = [(f"P{i}", f"P{i + 1}") for i in range(79)] + [("P79", "R0")]
    ring = [(f"R{i}", f"R{(i + 1) % 30}") for i in range(30)] + [("R5", "R4"), ("R7", "R9"), ("R20", "R20")]
    rounds, contraction = [], graph._contraction
    monkeypatch.setattr(graph, "_contraction", lambda *a: rounds.append(contraction(*a)) or rounds[-1])
    w = _cat_wiki(spark, path + ring)
    got = {r.category: r.cycle_length for r in graphs.category_cycles(w).collect()}
    assert got == {f"R{i}": 29 for i in range(30)} | {"R4": 2, "R5": 2, "R8": 30, "R20": 1}
    counts = {r.category: r.pages for r in graphs.category_tree_page_counts(w).collect()}
    assert len(counts) == 111 and set(counts.values()) <= {0, 1} and counts["Elsewhere"] == 1
    assert len(rounds) == 2 and max(map(len, rounds)) < 25


def _article_wiki(spark, n, links):
    pages = [page(i, 0, f"P{i}") for i in range(1, n + 1)]
    pages.append(page(n + 1, 0, "Redir", 1))
    lt = [(1000 + i, 0, f"P{i}") for i in range(1, n + 1)] + [(2000, 0, "Redir")]
    pl = [(u, 0, 1000 + v) for u, v in links] + [(1, 0, 2000), (1, 0, 1000 + 1)]
    return wiki_of(spark, wiki_page=pages, link_target=lt, page_link=pl)


def test_pagerank_matches_power_iteration(spark):
    n = 6
    links = [(1, 2), (2, 3), (3, 1), (4, 1), (4, 2), (2, 3), (5, 4)]
    w = _article_wiki(spark, n, links)
    got = {r.page_id: r.rank for r in graphs.link_pagerank(w).collect()}
    edges = sorted(set(links))
    out = {u: sum(1 for a, _ in edges if a == u) for u in range(1, n + 1)}
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = sum(rank[u - 1] for u in range(1, n + 1) if out[u] == 0)
        new = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for u, v in edges:
            new[v - 1] += 0.85 * rank[u - 1] / out[u]
        rank = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in range(1, n + 1):
        assert abs(got[i] - rank[i - 1]) < 1e-9


def test_components(spark):
    links = [(1, 2), (3, 2), (4, 5), (6, 7), (7, 8), (8, 4)]
    w = _article_wiki(spark, 9, links)
    got = {r.page_id: (r.component, r.size, r.main) for r in graphs.walled_gardens(w).collect()}
    assert got == {1: (1, 3, False), 2: (1, 3, False), 3: (1, 3, False),
                   4: (4, 5, True), 5: (4, 5, True), 6: (4, 5, True), 7: (4, 5, True),
                   8: (4, 5, True), 9: (9, 1, False)}


def test_pagerank_on_dump_matches_numpy(spark, data_root):
    from wikimaint import load_wiki

    w = load_wiki(spark, f"{data_root}/sf0.01")
    nodes, edges = graphs.article_graph(w)
    ids = sorted(r.node for r in nodes.collect())
    index = {v: i for i, v in enumerate(ids)}
    pairs = [(index[r.src], index[r.dst]) for r in edges.collect()]
    n = len(ids)
    out = np.zeros(n)
    for u, _ in pairs:
        out[u] += 1
    src = np.array([u for u, _ in pairs])
    dst = np.array([v for _, v in pairs])
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        new = np.full(n, 0.15 / n + 0.85 * dangling / n)
        np.add.at(new, dst, 0.85 * rank[src] / out[src])
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    got = {r.page_id: r.rank for r in graphs.link_pagerank(w).collect()}
    assert len(got) == n
    assert max(abs(got[v] - rank[index[v]]) for v in ids) < 1e-10


def test_pagerank_leaves_edges_in_place(spark, monkeypatch):
    nodes, edges = graphs.article_graph(_article_wiki(spark, 4, [(1, 2), (2, 3), (3, 1), (4, 1)]))
    plans, frame = [], type(nodes)
    write = frame.checkpoint

    def noted(self, *args):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return write(self, *args)

    monkeypatch.setattr(frame, "checkpoint", noted)
    settings = "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"
    before = [spark.conf.get(k) for k in settings]
    pagerank(nodes, edges, tol=0.5)  # few rounds
    assert plans[-1].count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(dst" in plans[-1]
    assert before == [spark.conf.get(k) for k in settings]
