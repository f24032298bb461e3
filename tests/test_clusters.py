import random

from firmmatch.operators.clusters import connected_components


def _brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    # a long chain (many rounds), a star around a hub, random small pieces and a self loop
    edges = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    edges += [("hub", f"s{i}") for i in range(200)]
    edges += [(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(80)]
    edges += [("10", "2"), ("2", "list_a-001"), ("x", "x")]
    df = spark.createDataFrame([e for e in edges if e[0] != e[1]], "u string, v string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _brute_force([e for e in edges if e[0] != e[1]])
