"""Sequences from a cutting-stock plan: every token once, no padding, a program solved to its optimum."""

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from loglake.llm import cutting_stock, packing

TEXTS = ["one two three " * 900, "short", "", None, " " * 3000 + "x", "word " * 700, "again " * 350] + [
    " ".join(f"w{k}" for k in range(n)) for n in range(1, 400, 7)]


@pytest.fixture(scope="module")
def docs(rows_of):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(3, "short", None, None), (None, "no id", None, None)]
    return rows_of(rows, "doc_id long, text string, length string, rank int").repartition(3)


@pytest.mark.parametrize("length", [64, 1024])
def test_every_token_lies_in_one_full_sequence(docs, length):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = cutting_stock.pack_by_patterns(docs, folder, length, end=5).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for k, text in enumerate(TEXTS):
        if k == 3:  # two rows have this id
            continue
        ids = np.append(packing.token_ids(text, folder), np.array([5], "<u4"))
        at = 0
        for p in sorted(by_doc[k], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    assert sum(p.length for p in by_doc[3]) == 1 + len(packing.token_ids("short", folder)) + 1
    for places in by_sequence.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at == length or at in [1 << k for k in range(10)]


def test_no_documents(rows_of):
    assert cutting_stock.pack_by_patterns(rows_of([], "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).count() == 0


def test_program_reaches_the_optimum_over_all_patterns():
    length, sizes, demand = 16, np.array([5, 6, 7, 9]), np.array([40, 31, 22, 17])
    patterns, uses = cutting_stock.pattern_uses(sizes, demand, length, gap=0)
    assert np.allclose(patterns.T @ uses, demand, atol=0.01)
    costs = [cutting_stock.cost(int(f), length) if f > 0 else 0 for f in patterns @ sizes]
    prices = np.linalg.solve(patterns.astype(float), costs)
    # Prices that no pattern exceeds prove that no plan is cheaper.
    for items in itertools.product(range(4), repeat=4):
        filled = int(np.array(items) @ sizes)
        if 0 < filled <= length:
            assert prices @ items <= cutting_stock.cost(filled, length) + 1e-6
