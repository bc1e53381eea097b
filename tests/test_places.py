"""Groups of linked nodes and links between close places, on made-up rows."""

import math
import random

from eventmix.operators.components import linked_groups
from eventmix.operators.places import in_cubes, near_links


def plain_groups(links):
    group = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def test_groups_of_chains_stars_and_random_links(spark):
    rng = random.Random(2)
    chain = [rng.sample(range(1000, 1060), 60)][0]
    links = list(zip(chain, chain[1:])) + [(5, n) for n in range(10, 40)]
    links += [(rng.randint(2000, 2080), rng.randint(2000, 2080)) for _ in range(60)]
    links = [(a, b) for a, b in links if a != b]
    got = linked_groups(spark.createDataFrame(links, "src long, dst long"))
    assert {r.node: r.group_id for r in got.collect()} == plain_groups(links)


def test_places_across_the_date_line_and_the_pole(spark):
    rows = [(1, "a", 10.0, 179.9), (2, "a", 10.0, -179.9), (3, "a", 89.9, 0.0), (4, "a", 89.9, 180.0), (5, "b", 10.0, 180.0), (6, "a", 10.0, 178.0), (7, "a", 10.0, 178.0), (8, None, 10.0, 178.0)]
    links = near_links(spark.createDataFrame(rows, "node long, kind string, latitude double, longitude double"), ["kind"])
    assert {frozenset((r.src, r.dst)) for r in links.collect()} == {frozenset(p) for p in [(1, 2), (3, 4), (6, 7)]}


def test_near_places_share_a_cube_at_two_rows_each(spark):
    rng = random.Random(5)
    points = []
    for i in range(1500):
        v = [rng.gauss(0, 1) for _ in "xyz"]
        points.append((i, *(x / math.hypot(*v) for x in v)))
    distance = 0.03
    near = {(a[0], b[0]) for a in points for b in points if a[0] < b[0] and math.dist(a[1:], b[1:]) <= distance}
    dealt = in_cubes(spark.createDataFrame(points, "i long, x double, y double, z double"), distance).collect()
    assert len(dealt) < 2.5 * len(points)
    held = {}
    for r in dealt:
        held.setdefault((r.x_cube, r.y_cube, r.z_cube), []).append(r.i)
    assert len(near) > 100 and near <= {(a, b) for members in held.values() for a in members for b in members}


def test_links_between_places_equal_a_plain_search(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("ab"), rng.uniform(40, 46), rng.uniform(177, 183)) for i in range(500)]
    rows = [(i, kind, lat, lon - 360 if lon > 180 else lon) for i, kind, lat, lon in rows]

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x[2:]) for x in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2))

    expected = {(b[0], a[0]) for a in rows for b in rows if a[0] < b[0] and a[1] == b[1] and km(a, b) <= 50}
    links = near_links(spark.createDataFrame(rows, "node long, kind string, latitude double, longitude double"), ["kind"])
    assert len(expected) > 500 and {(r.src, r.dst) for r in links.collect()} == expected
