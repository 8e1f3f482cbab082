"""Long codes, long chains and repeated rows get the same answers as short ones."""

from __future__ import annotations

import random

from ledgerlint.operators.compare import diff_matrices
from ledgerlint.operators.graph import alias_groups, resolve_chains
from ledgerlint.operators.similarity import nearest_codes


def test_alias_groups_and_chains_of_a_long_crosswalk(spark):
    names = [f"c{i:03d}" for i in range(121)]
    random.Random(5).shuffle(names)
    links = spark.createDataFrame([(1, a, b) for a, b in zip(names, names[1:])],
                                  "user_id long, from_cons_unit string, to_cons_unit string")
    groups = alias_groups(links).collect()
    assert len(groups) == 121 and {(r.group_code, r.group_size) for r in groups} == {("c000", 121)}
    hops = {r.from_cons_unit: (r.final_code, r.hops, r.cycle) for r in resolve_chains(links).collect()}
    assert hops == {name: (names[-1], 120 - i, False) for i, name in enumerate(names[:-1])}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_nearest_code_of_any_length(spark):
    rng = random.Random(11)

    def changed(code: str) -> str:
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(code))
            code = code[:at] + rng.choice(["", "Z", code[at] + "Y"]) + code[at + 1:]
        return code

    keys = ["".join(rng.choice("AB") for _ in range(n)) for n in (5, 21, 22, 23, 24, 25, 26, 27, 40, 41) for _ in range(3)]
    codes = sorted({changed(k) for k in keys for _ in range(3)})
    found = nearest_codes(
        spark.createDataFrame([(1, "leases", c) for c in codes], "submission_id long, dataset string, unknown_code string"),
        spark.createDataFrame([(1, k) for k in keys], "submission_id long, cons_unit string"))
    expected = {c: min((edits(c, k), k) for k in keys) for c in codes}
    assert {r.unknown_code: (r.distance, r.nearest_code) for r in found.collect()} == expected


def test_nearest_codes_of_many_blocks(spark):
    codes = spark.range(0, 400).selectExpr("id % 2 as submission_id", "'leases' as dataset", "concat('X', id) as unknown_code")
    keys = spark.range(0, 1200).selectExpr("id % 2 as submission_id", "concat('K', 10000 + id) as cons_unit")
    own = {s: [r.cons_unit for r in keys.where(f"submission_id = {s}").collect()] for s in (0, 1)}
    expected = {(s, f"X{i}"): min((edits(f"X{i}", k), k) for k in own[s]) for i in range(0, 400, 7) for s in (i % 2,)}
    # All pairs compared; then codes beyond two edits only, as in a large submission.
    for pairs in (120_000, 100):
        found = nearest_codes(codes, keys, direct_pairs=pairs)
        rows = {(r.submission_id, r.unknown_code): (r.distance, r.nearest_code) for r in found.collect()}
        assert len(rows) == 400 and {k: rows[k] for k in expected} == expected


def test_repeated_matrix_rows_pair_with_each_other(spark):
    matrix = spark.createDataFrame(
        [(1, "A", True, False, False, 1)] * 3 + [(2, "A", False, False, False, 0)] * 2 + [(2, "B", True, False, False, 1)],
        "submission_id long, cons_unit string, in_leases boolean, in_employees boolean, in_sites boolean, datasets_present int")
    pairs = spark.createDataFrame([(1, 2)], "submission_id long, other long")
    rows = [tuple(r)[2:] for r in diff_matrices(pairs, matrix, "other").collect()]
    assert sorted(rows) == sorted([("A", "in_leases", 0, 1), ("A", "datasets_present", 0, 1)] * 6
                                  + [("B", "in_leases", 1, 0), ("B", "datasets_present", 1, 0)])
