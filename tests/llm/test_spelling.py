"""Spelling variants against a search of all strings one edit away."""

import os
import random
import re
import zlib
from collections import Counter

from loglake.llm import spelling


def _near(word, letters):
    """Every string one edit away."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters}
            | {a + x + b[1:] for a, b in cuts if b for x in letters}) - {word}


def _expected(words, times):
    out, letters = {}, set("".join(words))
    for w, n in words.items():
        near = [v for v in _near(w, letters) if v in words]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form = best if best and words[best] >= times * n else None
        out[w] = (form, n, len(near), words[form] if form else None)
    roots = {}
    for w in words:
        end = w
        while out[end][0]:
            end = out[end][0]
        roots[w] = end
    return {w: (f, roots[w], n, k, m) for w, (f, n, k, m) in out.items()}


def _found(df):
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_forms_match_all_edits(rows_of):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.choice([3, 4, 5]))): rng.choice([1, 2, 5, 11, 60, 400]) for _ in range(250)}
    for size in (63, 64, 65, 66, 300):  # keys change their kind around 64 letters
        long = "".join(rng.choices("ab", k=size))
        words |= {long: 900, long[:-1]: 30, long[:9] + long[10:]: 4, long[:20] + "x" + long[21:]: 2, "q" + long: 100}
    assert _found(spelling.spelling_forms(rows_of(list(words.items()), "word string, n long"))) == _expected(words, 5)


def test_very_long_word_and_empty_table(rows_of):
    long = "ab" * 50_000
    found = _found(spelling.spelling_forms(rows_of([(long, 50), (long + "a", 5)], "word string, n long")))
    assert found[long + "a"][:2] == (long, long)
    assert spelling.spelling_forms(rows_of([], "word string, n long")).count() == 0


def test_word_counts_of_whole_table_match_plain_count(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    counts = Counter()
    for row in docs.collect():
        for word in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{row.doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    expected = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    words = spelling.word_counts(docs, noise=199)
    assert dict(map(tuple, words.collect())) == expected
    assert _found(spelling.spelling_forms(words)) == _expected(expected, 5)
