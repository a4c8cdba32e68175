"""Language identification, language-model scores and benchmark search."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ordersight.llm import context_mixing, decontamination, language_id
from tests.llm.samples import ODD, documents, sentence

LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "mnopqrst"}


def _labelled(spark, first: int, rows: int):
    langs = [sorted(LETTERS)[i % 3] for i in range(rows)]
    return documents(spark, [sentence(first + i, 30, LETTERS[k]) for i, k in enumerate(langs)], langs)


def test_language_is_found_on_held_out_texts(spark):
    model = language_id.fit(_labelled(spark, 0, 150).unionByName(documents(spark, [None, "x"])))
    rows = language_id.identify(_labelled(spark, 1000, 60), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 57
    assert all(0 <= r.score <= 1 for r in rows)


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    learned, train = [], language_id.train_ftrl
    monkeypatch.setattr(language_id, "train_ftrl", lambda rows, *more: (
        learned.append(len(rows)), train(rows, *more))[1])
    texts = [sentence(1, 30)] * 80 + [sentence(i, 30) for i in range(2, 12)]
    language_id.fit(documents(spark, texts, ["aa"] * len(texts)))
    assert 0 < learned[0] <= 11


def test_texts_without_letters_are_undetermined(spark):
    model = language_id.fit(_labelled(spark, 0, 30))
    rows = language_id.identify(documents(spark, [None, "", "12 + 3", "..."]), model).collect()
    assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    nothing = language_id.fit(documents(spark, ["text"]))
    assert language_id.identify(documents(spark, ["text"]), nothing).first().lang_pred == "und"


def test_scores_follow_the_counts_and_beat_plain_frequencies(spark):
    texts = [*(sentence(i % 7, 40) for i in range(60)), *ODD]
    docs = documents(spark, texts)
    rows = context_mixing.score(docs, training=F.col("doc_id") % 5 != 0, buckets=3).collect()
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for row in rows:
        found = words[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in found)
        assert (row.n_tokens, row.n_known) == (len(found), sum(counts[w] > 0 for w in found))
        assert row.train_tokens == total and math.isclose(row.base_score, base, rel_tol=1e-6)
        assert row.score < 0 < row.bits_per_byte
    held_out = [r for r in rows if r.doc_id % 5 == 0 and r.doc_id < 60]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_scores_without_training_texts(spark):
    row = context_mixing.score(documents(spark, ["a b"]), training=F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


def test_scores_depend_on_the_order_of_words(spark):
    texts = [sentence(i % 5, 40) for i in range(40)]
    mixed = [" ".join(reversed(t.split())) for t in texts[:5]]
    rows = context_mixing.score(documents(spark, [*texts, *mixed]), training=F.col("doc_id") < 40).collect()
    score = {r.doc_id: r.score for r in rows}
    assert all(score[i] > score[40 + i] / 2 for i in range(5))


def test_frequent_bytes_take_few_decisions():
    text = np.frombuffer("".join(f" {sentence(i, 200)}" for i in range(5)).encode(), np.uint8)
    spelling = context_mixing.spell(np.bincount(text, minlength=256))
    assert spelling.sizes[text].mean() < 5
    paths = [tuple(zip(spelling.nodes[a:a + n], spelling.ones[a:a + n]))
             for a, n in zip(spelling.starts, spelling.sizes)]
    assert len(set(paths)) == 256 and sum(0.5 ** len(p) for p in paths) == 1


def test_every_decision_is_counted_in_every_context():
    data = np.frombuffer(b"abracadabra abracadabra", np.uint8)
    contexts = np.stack([np.arange(len(data)) % (k + 2) for k in range(context_mixing.CONTEXTS)]).astype(np.uint32)
    spelling = context_mixing.spell(np.bincount(data, minlength=256))
    tables = np.zeros((context_mixing.CONTEXTS, context_mixing.SLOTS), np.uint32)
    context_mixing.count_contexts(spelling, data, contexts, tables)
    for table, context in zip(tables, contexts):
        want = Counter()
        for byte, root in zip(data, context_mixing._places(context)):
            steps = slice(spelling.starts[byte], spelling.starts[byte] + spelling.sizes[byte])
            want.update(2 * (int(root) ^ n) + b for n, b in zip(spelling.nodes[steps], spelling.ones[steps]))
        assert {i: table[i] for i in np.flatnonzero(table)} == want


def test_benchmark_passages_are_found_and_clean_texts_left(spark):
    items = [sentence(900 + i, 12 + 5 * i) for i in range(8)] + [None, "too short"]
    edited = items[6].split()
    edited[5:7] = ["other"]
    texts = [f"{sentence(i, 60)} {items[i]} {sentence(100 + i, 30)}" for i in range(6)]
    texts += [" ".join(edited), items[7], *(sentence(300 + i, 200) for i in range(20)), *ODD, "too short"]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)],
                                      "item_id long, text string, doc_id long")
    rows = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(i, i) for i in range(8)]


def test_paraphrases_of_short_answers_and_single_sentences_are_found(spark):
    asked, single = sentence(950, 20).split(), sentence(951, 20).split()
    changed = asked[13:] + asked[:13]
    moved = single[12:] + single[:12]
    texts = [" ".join(changed) + " it is blue, they say", " ".join(changed) + " it is red",
             " ".join(moved), " ".join(single[:12]), *(sentence(i, 100) for i in range(20))]
    benchmark = spark.createDataFrame([(0, " ".join(asked) + "? Blue."), (1, " ".join(single))],
                                      "item_id long, text string")
    rows = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 0), (2, 1)]


def test_common_subsequence():
    common = lambda a, b: decontamination.common_in_order(a.encode().split(), b.encode().split())
    assert [common("a b c d", "x a c b d"), common("a b a", "a a b a"), common("a", "")] == [3, 3, 0]
