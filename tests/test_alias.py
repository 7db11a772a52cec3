"""Alias resolution: one-step lookup, transitive closure and near-miss names."""

from regmarket.operators import enrich


def brute_closure(pairs):
    lookup = dict(pairs)
    out = {}
    for alias in lookup:
        seen = [alias]
        name, hops = lookup[alias], 1
        while name in lookup and name not in seen:
            seen.append(name)
            name, hops = lookup[name], hops + 1
        if name in lookup:
            cycle, probe = 1, lookup[name]
            while probe != name:
                probe, cycle = lookup[probe], cycle + 1
            out[alias] = (None, cycle)
        else:
            out[alias] = (name, hops)
    return out


def test_one_step_mapping_is_exact(spark):
    aliases = spark.createDataFrame([("K LTD", "K"), ("K2", "K LTD")], "alias string, canonical string")
    rows = spark.createDataFrame([("K LTD",), ("K LTD ",), ("K2",), (None,)], "brand string")
    got = [r["brand"] for r in enrich.canonical_brand(rows, aliases).collect()]
    assert got == ["K", "K LTD ", "K LTD", None]


def test_repeated_alias_does_not_multiply_rows(spark):
    aliases = spark.createDataFrame([("K LTD", "K"), ("K LTD", "KAY")], "alias string, canonical string")
    rows = spark.createDataFrame([("K LTD",), ("Z",)], "brand string")
    assert [r["brand"] for r in enrich.canonical_brand(rows, aliases).collect()] == ["K", "Z"]
