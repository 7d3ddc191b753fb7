"""Phrases against a plain count of all word sequences."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from loglake.llm import collocations


def _plain(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = {}
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inner[p[k:k + size]] = max(inner[p[k:k + size]], a)
        found = []
        for p, a in phrases.items():
            if not inner[p] or 100 * inner[p] < 50 * a:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -score)
    return out


def _found(df):
    rows = df.collect()
    assert len({(r.lang, r.rank) for r in rows}) == len(rows)
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in rows}


def test_phrases_of_whole_table_match_plain_count(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    expected = _plain([(r.lang, r.text) for r in docs.collect()], 3, 10, 2000)
    assert len(expected) > 100
    assert _found(collocations.collocations(docs)) == expected


@pytest.mark.parametrize("budget", [1, 40, 1 << 20])
def test_counts_do_not_depend_on_the_partition_of_the_tree(rows_of, budget):
    rng = random.Random(1)
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(["the", "The", "a", "é,", "\x00", "b\n", "of\tit", "."], k=rng.randrange(60))), "x")
            for _ in range(60)] + [("en", None, "x"), ("en", "", None), ("zz", " ,. ", None)]
    docs = rows_of(rows, "lang string, text string, phrase string").repartition(3)
    found = {(r.lang, r.phrase): r.f for r in collocations.phrase_counts(docs, 4, 3, budget).collect()}
    expected = Counter()
    for lang, text, _ in rows:
        for piece in re.split("[.,\n]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            expected[lang or "und", ""] += len(words)
            for size in range(1, 5):
                expected.update((lang or "und", " ".join(words[k:k + size])) for k in range(len(words) - size + 1))
    assert found == {k: n for k, n in expected.items() if n >= 3}


def test_no_documents(rows_of):
    assert collocations.collocations(rows_of([], "lang string, text string")).count() == 0
