"""Persons of the client register: held against hidden client ids and a comparison of all pairs."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vitalake.operators import identities
from vitalake.plans import reports

COLUMNS = "id_cliente bigint, documento string, segmento string, ciudad string, fecha_registro string"


def pairs_by(rows, key):
    groups = defaultdict(list)
    for k, r in enumerate(rows):
        if key(r) is not None:
            groups[key(r)].append(k)
    return {p for g in groups.values() for p in combinations(g, 2)}


def digits(text):
    return "".join(c for c in text or "" if c.isdigit())


def test_repeated_clients_are_found_without_their_ids(spark, out_dir):
    rows = reports.client_identities(spark, sf_dir("sf0.1"), out_dir).collect()
    raw = spark.read.parquet(sf_dir("sf0.1") + "/clientes.parquet")
    assert Counter(tuple(r)[:-1] for r in rows) == Counter(map(tuple, raw.collect()))
    assert all(r.persona is not None for r in rows)
    same_person = pairs_by(rows, lambda r: r.persona)
    repeated = pairs_by(rows, lambda r: (r.id_cliente, digits(r.documento)) if digits(r.documento) else None)
    assert len(repeated) >= 100
    assert len(repeated & same_person) >= 0.8 * len(repeated)
    assert sum(rows[a].id_cliente == rows[b].id_cliente for a, b in same_person) >= 0.9 * len(same_person)


def with_position(spark, rows):
    numbered = [(*r, "f", k) for k, r in enumerate(rows)]
    return spark.createDataFrame(numbered, COLUMNS + ", _src_file string, _src_row bigint")


def made_up_register():
    """Invented rows: a placeholder document on many of them, and some clients registered twice."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(300):
        document = "000" if k % 3 == 0 else f"CC-{k}"
        row = (k, document, str(rng.choice(["eps", "Poliza"])), f"Villa {rng.choice(list('abcdefgh'))}", f"2024-01-{rng.integers(1, 29):02}")
        rows.append(row)
        if k % 5 == 0:
            rows.append((k + 1000, document, row[2].upper(), row[3] if k % 2 else "Otra", row[4]))
    return rows + [(9001, None, "EPS", "Cali", "2024-01-01"), (9002, None, "EPS", "Cali", "2024-01-01"), (9003, "--", None, None, None),
                   (9004, "77", None, None, None), (9005, "77", None, None, None)]


def test_groups_equal_a_comparison_of_all_pairs(spark, tmp_path):
    rows = made_up_register()
    got = identities.client_identities(with_position(spark, rows), str(tmp_path / "a")).collect()
    clean = [(digits(d), s and s.upper(), c, f) for _, d, s, c, f in rows]
    sizes = Counter(c[0] for c in clean)

    def pattern(a, b):
        return frozenset(n for n, x, y in zip(identities.FIELDS, a[1:], b[1:]) if x is not None and x == y)

    pairs = [(a, b) for a, b in combinations(range(len(rows)), 2) if clean[a][0] and clean[a][0] == clean[b][0]]
    counts = defaultdict(lambda: [0] * len(identities.PATTERNS))
    for a, b in pairs:
        counts[int(np.log2(sizes[clean[a][0]]))][identities.PATTERNS.index(pattern(clean[a], clean[b]))] += 1
    chances = {f: sum(n * n for v, n in Counter(c[k + 1] for c in clean).items() if v is not None) / len(rows) ** 2
               for k, f in enumerate(identities.FIELDS)}
    likely = identities.match_probabilities(dict(counts), chances)
    person = list(range(len(rows)))
    for a, b in pairs:
        if likely[int(np.log2(sizes[clean[a][0]]))][identities.PATTERNS.index(pattern(clean[a], clean[b]))] >= 0.5:
            old, new = person[b], person[a]
            person = [new if p == old else p for p in person]
    ids = {r[0]: p for r, p in zip(rows, person)}
    found = {r.id_cliente: r.persona for r in got}
    assert len(set(zip(ids.values(), (found[i] for i in ids)))) == len(set(ids.values())) == len(set(found.values()))
    assert 30 < len(ids) - len(set(ids.values())) < 80


def test_ids_take_no_part_and_an_empty_register_works(spark, tmp_path):
    rows = with_position(spark, made_up_register())
    first = identities.client_identities(rows, str(tmp_path / "a")).select("persona").collect()
    renumbered = rows.withColumn("id_cliente", F.col("id_cliente") % 7)
    assert Counter(first) == Counter(identities.client_identities(renumbered, str(tmp_path / "b")).select("persona").collect())
    assert identities.client_identities(rows.limit(0), str(tmp_path / "c")).count() == 0
