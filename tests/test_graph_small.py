"""Small exact cases of the graph semantics, and random multigraphs against brute force."""

from collections import Counter

from hypothesis import given, settings, strategies as st

from gamelens.operators import graph, paths


def _responses(spark, edges):
    return spark.createDataFrame([(s, d, None) for s, d in edges],
                                 "item_id bigint, parent_item_id bigint, ts timestamp")


def _items(spark, authors):
    return spark.createDataFrame([(i, 1, u, None) for i, u in authors.items()],
                                 "item_id bigint, session_id bigint, user_id bigint, ts timestamp")


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


# --- brute force over edge identities ------------------------------------------------

def brute_paths(edges, length):
    """All paths with exactly ``length`` edges as message lists, one per edge-level path."""
    out = []

    def walk(path_nodes, used):
        if len(used) == length:
            out.append(tuple(path_nodes))
            return
        for eid, (s, d) in enumerate(edges):
            if eid not in used and s == path_nodes[-1]:
                walk(path_nodes + [d], used | {eid})

    for eid, (s, d) in enumerate(edges):
        walk([s, d], {eid})
    return Counter(out)


def brute_longest(edges):
    length = 0
    while brute_paths(edges, length + 1):
        length += 1
    return length


def brute_coefficients(pairs):
    simple = {(s, d) for s, d in pairs if s != d}
    out = {}
    for u in {s for s, _ in simple}:
        k = sum(1 for s, d in pairs if s == u and d != u)
        nb = {d for s, d in simple if s == u}
        links = sum(1 for a in nb for b in nb if a != b and (a, b) in simple)
        if links:
            out[u] = (k, links, links / (k * (k - 1)))
    return out


# --- fixed cases ----------------------------------------------------------------------

CHAIN = [(i, i - 1) for i in range(10, 1, -1)] + [(11, 9)]


def test_chain_paths_by_length(spark):
    df = _responses(spark, CHAIN)
    for length, starts in ((8, [9, 10, 11]), (9, [10, 11]), (10, [])):
        rows = paths.reply_chains(df, length).collect()
        assert sorted(r.start_item for r in rows) == starts
        assert all(r.length == length and len(r.items) == length + 1 for r in rows)


def test_chain_participants_and_longest(spark):
    df = _responses(spark, CHAIN)
    authors = {i: i % 3 + 1 for i in range(1, 11)}
    authors.update({11: 4, 12: 5})
    items = _items(spark, authors)
    rows = paths.chain_participants(df, items, 8).collect()
    assert len(rows) == 27
    per_path = Counter()
    for r in rows:
        per_path[tuple(r["items"])] += 0
    users = {}
    for r in rows:
        users.setdefault(tuple(r["items"]), set()).add(r.user_id)
    assert sorted(len(v) for v in users.values()) == [3, 3, 4]
    longest = paths.longest_chains(df, items).collect()
    assert sorted((r.length, r.n_users) for r in longest) == [(9, 3), (9, 4)]


def test_cycle_and_parallel_edges(spark):
    cycle = _responses(spark, [(1, 2), (2, 1)])
    assert len(paths.reply_chains(cycle, 2).collect()) == 2
    assert paths.reply_chains(cycle, 3).collect() == []
    parallel = _responses(spark, [(3, 2), (3, 2), (2, 1)])
    rows = paths.reply_chains(parallel, 2).collect()
    assert [tuple(r["items"]) for r in rows] == [(3, 2, 1), (3, 2, 1)]


def test_thread_roots_with_cycle(spark):
    responses = _responses(spark, [(2, 1), (3, 2), (3, 2), (5, 4), (4, 5), (6, 5)])
    items = _items(spark, {1: 1, 7: 2})
    got = {r.item_id: (r.root_item, r.depth) for r in paths.thread_roots(items, responses).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (None, None), 5: (None, None),
                   6: (None, None), 7: (7, 0)}


COEF_EDGES = [(1, 1), (1, 2), (1, 2), (1, 3), (1, 4), (2, 3), (2, 3), (3, 2), (3, 4), (4, 1), (5, 2), (5, 3)]


def test_clustering_coefficients_fixed(spark):
    edges = _edges(spark, COEF_EDGES)
    got = {r.user_id: (r.k, r.links, r.coef) for r in graph.clustering_coefficients(edges).collect()}
    assert got == {1: (4, 3, 0.25), 5: (2, 2, 1.0)}
    seeds = spark.createDataFrame([(u,) for u in range(1, 6)], "user_id bigint")
    seeded = {r.user_id: (r.k, r.links, r.coef)
              for r in graph.clustering_coefficients(edges, seeds=seeds).collect()}
    assert seeded == got


def test_simple_clustering_coefficients_fixed(spark):
    edges = _edges(spark, COEF_EDGES)
    got = {r.user_id: (r.k, r.links, r.coef) for r in graph.clustering_coefficients(edges, simple=True).collect()}
    assert got == {1: (3, 3, 0.5), 2: (1, 0, 0.0), 3: (2, 0, 0.0), 4: (1, 0, 0.0), 5: (2, 2, 1.0)}


def test_neighbourhood_sizes_fixed(spark):
    got = {r.user_id: (r.k, r.n_neighbours)
           for r in graph.neighbourhood_sizes(_edges(spark, COEF_EDGES)).collect()}
    assert got == {1: (4, 3), 2: (2, 1), 3: (2, 2), 4: (1, 1), 5: (2, 2)}


# --- random multigraphs ---------------------------------------------------------------

small_edges = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 6)), min_size=1, max_size=10)


@settings(max_examples=12, deadline=None)
@given(small_edges, st.integers(1, 4))
def test_paths_match_brute_force(spark, edges, length):
    got = Counter(tuple(r["items"]) for r in paths.reply_chains(_responses(spark, edges), length).collect())
    assert got == brute_paths(edges, length)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(1, 5)), min_size=1, max_size=7))
def test_longest_matches_brute_force(spark, edges):
    items = _items(spark, {i: i for i in range(1, 6)})
    rows = paths.longest_chains(_responses(spark, edges), items).collect()
    length = brute_longest(edges)
    assert {r.length for r in rows} == {length}
    assert Counter(tuple(r["items"]) for r in rows) == brute_paths(edges, length)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 7), st.integers(1, 7)), min_size=1, max_size=25))
def test_coefficients_match_brute_force(spark, pairs):
    expected = brute_coefficients(pairs)
    got = {r.user_id: (r.k, r.links, r.coef) for r in graph.clustering_coefficients(_edges(spark, pairs)).collect()}
    assert got == expected
    seeds = spark.createDataFrame([(u,) for u in (1, 2, 3)], "user_id bigint")
    seeded = {r.user_id: (r.k, r.links, r.coef)
              for r in graph.clustering_coefficients(_edges(spark, pairs), seeds=seeds).collect()}
    assert seeded == {u: v for u, v in expected.items() if u in (1, 2, 3)}


def brute_roots(parents, nodes):
    out = {}
    for n in nodes:
        cur, depth, seen = n, 0, {n}
        while cur in parents:
            cur = parents[cur]
            depth += 1
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
        out[n] = (cur, depth)
    return out


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 12), max_size=10), st.sets(st.integers(1, 15), max_size=5))
def test_thread_roots_match_brute_force(spark, parents, loose):
    edges = list(parents.items()) + list(parents.items())[:2]
    nodes = set(loose) | set(parents) | set(parents.values())
    got = {r.item_id: (r.root_item, r.depth)
           for r in paths.thread_roots(_items(spark, {i: 1 for i in loose}), _responses(spark, edges)).collect()}
    assert got == brute_roots(parents, nodes)
