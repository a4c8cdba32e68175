"""Dropping shared lines against a plain Python version."""

from __future__ import annotations

import random
from collections import defaultdict

from ordersight.llm.line_dedup import drop_shared_lines
from tests.llm.samples import ODD, documents

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, min_chars=20, min_docs=3):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    rank = lambda doc: (doc is not None, doc or 0)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)], key=rank) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def _texts():
    draw = random.Random(5)
    lines = [f"{'Shared line number ' * 2}{i}" for i in range(12)] + [
        "ÀÉ capitals beyond ASCII keep their case", "àé capitals beyond ascii keep their case", "short", "", " \t "]
    out = []
    for _ in range(80):
        part = draw.choices(lines, k=draw.randint(1, 9))
        out.append("\n".join(draw.choice(["{}", "  {}\r", "\x0b{}\t"]).format(
            draw.choice([str.upper, str])(x) if x.isascii() else x) for x in part))
    return out


def test_lines_in_many_documents_stay_in_one(spark):
    texts = _texts() + ODD + [ODD[8]] * 3
    got = drop_shared_lines(documents(spark, texts)).collect()
    assert sorted(map(tuple, got), key=repr) == _expected(list(enumerate(texts)))


def test_repeated_and_missing_ids_count_as_one_document(spark):
    line = "a line that is long enough"
    rows = [(1, line), (1, line), (1, f"x\n{line}"), (2, line), (None, line), (None, f"{line}\ny"), (3, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_shared_lines(docs).collect()), key=repr) == _expected(rows)


def test_a_line_in_a_third_of_all_documents(spark):
    texts = [f"terms and conditions apply here\nown line {i} of this text" if i % 3 == 0 else f"text {i}"
             for i in range(3000)]
    got = {r.doc_id: r for r in drop_shared_lines(documents(spark, texts)).collect()}
    assert [i for i, r in got.items() if "terms" in r.text] == [2997] and len(got) == 3000


def test_no_documents(spark):
    assert drop_shared_lines(documents(spark, [])).count() == 0
