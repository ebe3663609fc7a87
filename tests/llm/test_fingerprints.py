"""Paragraph fingerprints read back and compared, and documents beside their successors, on texts made up for the test."""

import numpy as np

from starlens.llm.fingerprints import changed_paragraphs, differences, fingerprint, stored_differences, with_next_text


def test_stored_fingerprints_subtract():
    rng = np.random.default_rng(5)
    old = [rng.integers(-2**62, 2**62, 40) for _ in range(60)]
    new = [np.concatenate([x[i % 3:], rng.integers(-2**62, 2**62, i % 3)]) for i, x in enumerate(old)]
    new[-1] = rng.integers(-2**62, 2**62, 40)  # nothing in common: more than a fingerprint can tell
    found, whole = stored_differences(fingerprint(old), fingerprint(new)), differences(old, new)
    assert found[-1] is None and sum(f is not None for f in found) > 50
    for f, (removed, added), a, b in zip(found, whole, old, new):
        assert set(removed.view(np.int64)) == set(a) - set(b) and set(added.view(np.int64)) == set(b) - set(a)
        if f is not None:
            assert set(f[0]) == set(removed) and set(f[1]) == set(added)


def test_the_next_document_in_any_number_of_ranges(spark, docs):
    ids = [i * i for i in range(300)]
    rows = docs([f"text {i}" for i in ids], ids)
    following = dict(zip(ids[1:] + ids[:1], ids))  # by descending id, the last is followed by the first
    for parts in (1, 7, 3000):
        got = {r.doc_id: (r.text, r.next_text) for r in with_next_text(rows.repartition(5), parts).collect()}
        assert got == {i: (f"text {i}", f"text {following[i]}") for i in ids}
    assert with_next_text(docs([None], [9]), 4).first().next_text == ""
    assert with_next_text(rows.limit(0), 4).count() == 0
    missing = sorted(r.next_text for r in with_next_text(docs(["a", "b", "c"], [1, None, None]), 3).collect())
    assert missing == ["a", "b", "c"]


def test_changed_paragraphs_keep_other_columns(spark):
    pairs = spark.createDataFrame([(1, "One. Two.\nThree", "One. Two.\nFour", "x")], "id long, old string, new string, added string")
    found = changed_paragraphs(pairs, "old", "new")
    assert found.columns == ["id", "old", "new", "removed", "added"]
    assert [len(found.first()[c]) for c in ("removed", "added")] == [1, 1]
