"""Duplicate operators against brute force on small rows."""

from __future__ import annotations

import numpy as np

from ordersight.llm import exact_dedup, near_dedup, substring_dedup
from ordersight.llm.components import connect
from tests.llm.samples import ODD, documents, sentence


def test_exact_groups_keep_the_longest_then_first(spark):
    texts = ["a b", "ab", "a  b", "a  b", None, "", "  ", "c", "x" * 300 + "1", "x" * 300 + "2"]
    rows = {r.doc_id: r for r in exact_dedup.duplicate_groups(documents(spark, texts)).collect()}
    assert [rows[i].keep_id for i in range(len(texts))] == [2, 2, 2, 2, 6, 6, 6, 7, 8, 9]
    assert [rows[i].group_size for i in range(len(texts))] == [4, 4, 4, 4, 3, 3, 3, 1, 1, 1]
    assert [i for i in rows if rows[i].kept] == [i for i in rows if rows[i].keep_id == i]


def test_exact_groups_carry_columns_of_repeated_ids(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (1, "other", "y"), (None, "ab", "z"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string")
    found = exact_dedup.duplicate_groups(docs, carry=("mark",)).collect()
    assert sorted((str(r.doc_id), str(r.mark), r.group_size) for r in found) == [
        ("1", "x", 3), ("1", "x", 3), ("1", "y", 1), ("2", "None", 1), ("None", "z", 3)]


def _components(texts, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def _near_copies(groups: int, copies: int) -> list:
    texts = []
    for group in range(groups):
        words = sentence(group, 120).split()
        for copy in range(copies):
            changed = list(words)
            for place in np.random.default_rng(copy).integers(0, 120, copy % 4):
                changed[place] = f"new{copy}"
            texts.append(" ".join(changed))
    return texts


def test_near_duplicates_equal_brute_force(spark):
    texts = [*_near_copies(6, 9), *ODD, "one two", "ONE  two", "one two three"]
    rows = near_dedup.near_duplicates(documents(spark, texts), percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == _components(texts, 85)


def test_near_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 4)
    texts = _near_copies(2, 12)
    rows = near_dedup.near_duplicates(documents(spark, texts), percent=80).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == _components(texts, 80)


def test_components_follow_long_chains(spark):
    chain = [(f"b{i}", i + k) for i in range(40) for k in (0, 1)] + [("other", 90), ("other", 80)]
    rows = connect(spark.createDataFrame(chain, "bucket string, id long")).collect()
    assert {r.id: r.label for r in rows} == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def test_equal_strings_share_a_piece_however_long_the_data_is(monkeypatch):
    monkeypatch.setattr(substring_dedup, "PLACE_BITS", 10)
    shared = sentence(60, 100).encode()
    cells = substring_dedup.cut_cells([shared, sentence(61, 2000).encode(), shared], 40)
    early = cells.piece[cells.first < cells.borders[1]]
    late = cells.piece[cells.first >= cells.borders[2]]
    assert len(early) > 5 and early.tolist() == late.tolist()


def test_repeated_strings_equal_brute_force(spark):
    shared, length = sentence(50, 30), 40
    texts = [*ODD[:8], f"start {shared} end", f"{shared[:90]} other words", "z" * 95,
             f"{sentence(51, 12)} {shared[20:]}", sentence(52, 40)]
    encoded = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in encoded:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(
        documents(spark, texts), length=length, buckets=3).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(encoded):
        gone = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            gone[start:start + length] |= seen[text[start:start + length]] > 1
        assert bytes(rows[i].kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert sum(s.end - s.begin for s in rows[i].spans) == gone.sum()
