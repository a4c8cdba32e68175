"""Token alignment against the libraries and a token-by-token walk."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from ordersight.llm import token_alignment
from tests.llm.samples import ODD, documents, sentence

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [*ODD, "two  spaces   and\ttabs\n\n", " leading", "trailing ", " ", "   ", "x\u2581y \u2581", "<s>a</s>",
         "e\u0301 \ufb01 \x00 \U0001f469\u200d\U0001f4bb", *[sentence(i, 40) for i in range(20)], sentence(4, 40)]


def _walk(a, b, a_bytes, b_bytes):
    """Groups and links of one text, token by token."""
    i = j = 0
    a_end, b_end = len(a_bytes[0]), len(b_bytes[0])
    groups, links = [([a[0]], [b[0]])], [(a[0], b[0])]
    while (i, j) != (len(a) - 1, len(b) - 1):
        both = a_end == b_end
        if both:
            groups.append(([], []))
        forward = (a_end <= b_end), (b_end <= a_end)
        if forward[0]:
            i += 1
            a_end += len(a_bytes[i])
            groups[-1][0].append(a[i])
        if forward[1]:
            j += 1
            b_end += len(b_bytes[j])
            groups[-1][1].append(b[j])
        links.append((a[i], b[j]))
    return ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups), links


def _expected(texts):
    first = Tokenizer.from_file(FIRST)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    letters = token_alignment._byte_letters()
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("\u2581", " ").encode() for i in b]
        spaced = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != spaced or b"".join(b_bytes) != spaced:
            found.append((0, 0, "", []))
        else:
            found.append((len(a), len(b), *_walk(a, b, a_bytes, b_bytes)))
    docs = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    return [(i, n_a, n_b, len(groups.split(";")) if groups else 0, len(links), groups,
             sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links))
            for i, (n_a, n_b, groups, links) in enumerate(found)]


def test_alignment_equals_a_walk_over_the_tokens(spark):
    got = token_alignment.rate_links(token_alignment.align(documents(spark, TEXTS), FIRST, SECOND))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, got.collect())) == _expected(TEXTS)


def test_words_with_equal_hashes_are_told_apart():
    words = token_alignment.vocabulary(FIRST)
    texts = token_alignment.pa.array([" alpha beta", " gamma"])
    want = words(texts).to_pylist()
    # Both hashes now lead to the ids of another word, as if the hashes had met.
    for h in words.places:
        words.places[h] = 0
    assert words(texts).to_pylist() == want
    words._forget()


def test_no_documents(spark):
    empty = token_alignment.align(documents(spark, []), FIRST, SECOND)
    assert token_alignment.rate_links(empty).count() == 0
