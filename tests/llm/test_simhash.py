"""SimHash links against comparing all pairs."""

import numpy as np

from ledgerlint.llm.common import materialize
from ledgerlint.llm.components import component_roots
from ledgerlint.llm.simhash import Forest, fingerprint, linked_fingerprints, near_duplicates, without_near_duplicates
from tests.llm.test_components import union


def _values(n, rng):
    centres = rng.integers(0, 2**64, n // 10, dtype=np.uint64)
    values = np.repeat(centres, 10)
    for _ in range(3):
        values ^= np.uint64(1) << rng.integers(0, 64, len(values)).astype(np.uint64)
    return np.unique(values)


def test_trees_find_all_within_the_radius():
    values = _values(600, np.random.default_rng(1))
    tree = np.arange(len(values)) % 3
    query, found = Forest(values, np.arange(len(values)), tree).search(np.arange(len(values)), tree, 6)
    near = (np.bitwise_count(values[:, None] ^ values) <= 6) & (tree[:, None] == tree)
    assert sorted(zip(query.tolist(), found.tolist())) == list(zip(*(x.tolist() for x in np.nonzero(near))))


def test_links_connect_what_all_pairs_connect(spark):
    values = _values(800, np.random.default_rng(2))
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 4).tolist()
    want = union(range(len(values)), near)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values.view(np.int64).tolist())], "id long, fingerprint long")
    for tree_rows in (4096, 3):
        roots = {r.node: r.root for r in component_roots(linked_fingerprints(df, tree_rows=tree_rows)).collect()}
        assert {i: roots.get(i, i) for i in want} == want


def test_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "x"), (3, text.upper(), "x"), (9, text + " tail", None), (1, "other words entirely here now", "x"),
            (7, None, "x"), (8, "", "x"), (6, " \n", "x"), (None, text, "x"), (3, text.upper(), "x"), (4, text * 200, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = materialize(near_duplicates(docs)).collect()
    assert len(got) == len(rows)
    component = {r.doc_id: r.component_id for r in got}
    assert component[5] == component[3] == component[9] == component[None] == 3
    assert component[7] == component[8] == component[6] == 6 and component[1] == 1
    assert fingerprint("A b") == fingerprint(" a\tb ") != fingerprint("Ä b") != fingerprint("ä b")
    kept = without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect())[:2] == [1, 3] and set(kept.columns) == set(docs.columns)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_documents_with_missing_and_shared_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (4, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]),
            (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.doc_id, r.text) for r in without_near_duplicates(docs).collect()}
    assert kept == {(None, texts[0]), (4, texts[1]), (7, texts[2]), (7, texts[3]), (None, None)}
    assert without_near_duplicates(docs).count() == len(kept)
    assert sorted(r.component_id or 0 for r in near_duplicates(docs).collect()) == [0, 0, 0, 4, 4, 7, 7, 7]
