"""Proposals for misspelled city names against a comparison of all names."""

from collections import Counter

from tests.conftest import sf_dir
from vitalake.operators.city_names import spelling_proposals
from vitalake.plans import reports


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def proposals_by_hand(names, share):
    counts = Counter(n.lower() for n in names if n and n.lower() != "desconocido")
    good = [n for n, c in counts.items() if c >= share * sum(counts.values())]
    rows = set()
    for name, n in counts.items():
        if name not in good:
            near = [g for g in good if one_apart(g, name)]
            rows.add((name, n, len(near), near[0] if len(near) == 1 else None))
    return rows


def test_city_proposals(spark):
    names = (["Cali"] * 30 + ["Cala"] * 30 + ["Bogota D.C."] * 40 + ["Ñu"] * 20
             + ["Cal", "Calo", "Bogota D.C", "Bogota  D.C.", "bogotta d.c.", "Ñ", "Cúcuta", "", None, "Desconocido", "Xcali", "Clai"])
    got = {tuple(r) for r in spelling_proposals(spark.createDataFrame([(n,) for n in names], "ciudad string"), 0.05).collect()}
    assert got == proposals_by_hand(names, 0.05) and len(got) == 9


def test_city_proposals_of_the_register(spark):
    names = [r.ciudad for r in reports.cleaned_cities(spark, sf_dir("sf0.01")).collect()]
    got = {tuple(r) for r in reports.city_spelling(spark, sf_dir("sf0.01")).collect()}
    assert got == proposals_by_hand(names, 0.01)
