"""Linkage of made-up people, some of them registered twice with mistakes; and the learned probabilities."""

import random

import numpy as np

from custodia.operators.linkage import candidate_pairs, match_probabilities
from custodia.plans.patients import registered_twice

SCHEMA = "patient_id long, first_name string, last_name string, date_of_birth string, gender string, phone string, address string"


def people(n, rng):
    word = lambda k: "".join(rng.choice(["ba", "ke", "li", "mo", "nu", "ra", "si", "to"]) for _ in range(k)).title()
    firsts, lasts = [word(3) for _ in range(60)], [word(4) for _ in range(150)]
    return [(i, rng.choice(firsts), rng.choice(lasts), f"{rng.randrange(1940, 2010)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}",
             rng.choice("FM"), f"({rng.randrange(200, 999)}) 555-01{rng.randrange(100):02}", f"{rng.randrange(999)} {word(2)} St") for i in range(1, n + 1)]


def test_people_registered_twice(spark):
    rng = random.Random(6)
    rows = people(900, rng)
    copies = []
    for i, first, last, born, gender, phone, address in rows[::9]:
        digits = "".join(c for c in phone if c.isdigit())
        copies.append(rng.choice([
            (-i, first[0], last, born, gender, digits, None), (-i, first.upper(), last[1] + last[0] + last[2:], born, None, digits, None),
            (-i, first, last, None, gender, digits, address), (-i, first, last + " ", born, gender, None, address.lower())]))
    odd = [(2000 + i, None, None, None, None, None, None) for i in range(50)] + [(3000, "", " ", "", "", "-", "")] + rows[:30]
    found = registered_twice(spark.createDataFrame(rows + copies + odd, SCHEMA)).collect()
    right = [r for r in found if r.patient_id == -r.other_id]
    assert len(right) >= 0.95 * len(copies) and len(right) >= 0.95 * len(found)
    assert len({(r.patient_id, r.other_id) for r in found}) == len(found) and all(0.5 < r.probability <= 1 for r in found)
    assert registered_twice(spark.createDataFrame([], SCHEMA)).count() == 0


def test_candidates_are_all_pairs_that_agree_twice(spark):
    rng = random.Random(1)
    rows = [(i, *(rng.choice([None, 1, 2, 3]) for _ in range(3))) for i in range(60)]
    frame = spark.createDataFrame(rows, "id int, x int, y int, z int")
    got = sorted((r.a.id, r.b.id) for r in candidate_pairs(frame, "id", [("x", "y"), ("y", "z")]).collect())
    same = lambda a, b, *columns: all(a[c] is not None and a[c] == b[c] for c in columns)
    assert got == sorted((a[0], b[0]) for a in rows for b in rows if a[0] > b[0] and (same(a, b, 1, 2) or same(a, b, 2, 3)))


def test_probabilities_are_calibrated():
    """Comparisons drawn from known chances: the mean probability equals the share of true matches."""
    rng = np.random.default_rng(3)
    chance, same = np.array([[0.9, 0.02, 0.08]] * 4), np.array([[0.2, 0.1, 0.7]] * 4)
    draw = lambda table, n: np.stack([rng.choice(3, n, p=row) for row in table], axis=1)
    matches, others = draw(same, 3000), draw(chance, 200_000)
    rows, true = np.concatenate([matches, others]), np.arange(203_000) < 3000
    patterns, place, counts = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
    found = match_probabilities(patterns, counts.astype(float), chance, len(rows))[place.ravel()]
    assert abs(found.sum() - 3000) < 300
    likely = found > 0.5
    assert abs(found[likely].mean() - true[likely].mean()) < 0.05
