"""Country suggestions for actor names, compared with a plain edit distance."""

import random

from eventmix.operators.names import country_suggestions, similar_names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(name: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "Q", "É" + name[at : at + 1]]) + name[at + 1 :]
    return name


def test_similar_names_equal_brute_force(spark):
    rng = random.Random(5)
    names = ["".join(rng.choice("ABCD ") for _ in range(n)) for n in (1, 4, 9, 10, 11, 19, 20, 35, 60, 120)]
    known = sorted({changed(n, e, rng) for n in names for e in (0, 1, 2, 3, 6)} | {"A" * 40, "A" * 41})
    names += ["A" * 39, "A" * 12]
    pairs = similar_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(k,) for k in known], "known_name string"))
    expected = {(n, k) for n in names for k in known if distance(n, k) <= len(n) // 10}
    assert sorted(map(tuple, pairs.collect())) == sorted(expected)


def test_suggestions(spark):
    events = spark.createDataFrame(
        [
            ("Prime  Minister", None), (" PRIME MINISTER ", None),
            ("PRIME MINISTXR", "usa "), ("PRIME MINISTER", "GBR"), ("PRIME MINISTER", "??"),
            ("ARMY", None), ("ARMX", "USA"), (None, None), ("  ", None),
        ],
        "actor1_name string, actor1_country_code string",
    )
    countries = spark.createDataFrame([("USA",), ("GBR",)], "country_code string")
    got = sorted(map(tuple, country_suggestions(events, countries).collect()))
    assert got == [("ARMY", 1, 0, None, None), ("PRIME MINISTER", 2, 2, "GBR", 0.5)]
