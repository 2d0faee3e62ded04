"""Released ranges of made-up patients: every group is large enough, cannot be cut further, and overlaps no other."""

import hashlib
import hmac
import itertools
import random
from datetime import date, timedelta

import pytest

from custodia.operators import anonymity
from custodia.plans.research import no_show_extract


def details(row):
    gender = (row[1] or "").strip()[:1].upper()
    born, code = row[2], (row[3] or "")[-5:]
    return gender if gender in ("F", "M") else None, born if born and born[4] == "-" else None, code if code.isdigit() and len(code) == 5 else None


@pytest.mark.parametrize("in_task", [200_000, 60])
def test_extract(spark, monkeypatch, in_task):
    monkeypatch.setattr(anonymity, "_IN_TASK", in_task)
    rng, k = random.Random(2), 5
    day = lambda: str(date(1950, 1, 1) + timedelta(days=int(rng.triangular(0, 20000, 500))))
    rows = [(i, rng.choice(["F", " male", "Male", "U", None]), rng.choice([day(), day(), "1970-01-01", None, "31/12/1999"]),
             rng.choice([f"1 Road, X {rng.randrange(99):05}", None, "no code"])) for i in range(1500)]
    visits = [(i, rng.randrange(1500), rng.random() < 0.3) for i in range(3000)]
    visits += visits[:50]
    found = no_show_extract(
        spark.createDataFrame(rows, "patient_id long, gender string, date_of_birth string, address string"),
        spark.createDataFrame(visits, "appointment_id long, patient_id long, no_show boolean"), "a key", k).collect()

    name = lambda i: hmac.new(b"a key", str(i).encode(), hashlib.sha256).hexdigest()
    people = {name(r[0]): details(r) for r in rows}
    kind = lambda p: (p[0], p[1] is None, p[2] is None)
    sizes = {}
    for p in people.values():
        sizes[kind(p)] = sizes.get(kind(p), 0) + 1
    assert {r.pseudonym for r in found} == {n for n, p in people.items() if sizes[kind(p)] >= k} and len(found) == len({r.pseudonym for r in found})
    groups = {}
    for r in found:
        gender, born, code = people[r.pseudonym]
        assert r.gender == gender and (r.birth_from is None) == (born is None) and (r.postal_from is None) == (code is None)
        groups.setdefault((kind(people[r.pseudonym]), str(r.birth_from), str(r.birth_to), r.postal_from, r.postal_to), []).append((born, code))
    for (_, *ranges), members in groups.items():
        assert len(members) >= k
        for d in (0, 1):
            values = sorted(m[d] for m in members if m[d] is not None)
            assert not values or [values[0], values[-1]] == ranges[2 * d : 2 * d + 2]
            assert not any(i >= k and len(values) - i >= k for i in range(1, len(values)) if values[i] != values[i - 1])
    for (a, b) in itertools.combinations(groups, 2):
        if a[0] == b[0]:
            assert any(a[i + 1] < b[i] or b[i + 1] < a[i] for i in (1, 3) if a[i] not in (None, "None"))
    once = {(i, p): missed for i, p, missed in visits}
    for r in found[:200]:
        own = [missed for (_, p), missed in once.items() if name(p) == r.pseudonym]
        assert (r.appointments, r.no_shows) == (len(own), sum(own))
