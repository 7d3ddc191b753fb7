"""Clashing columns, very long white space and very long texts, and line labels against all labellings."""

import itertools
import os
import time

import numpy as np
import pytest

from loglake.llm import mixing, packing, quality, secret_search


@pytest.mark.parametrize("space", [" ", "\t", "\n", "\r\n"])
def test_a_million_white_spaces_before_a_word(space):
    folder, text = os.environ["TOKENIZER_DIR"], "x" + space * 1_000_000 + "word"
    assert packing.token_ids(text, folder).tolist() == packing._tokenizer(folder).encode(text, add_special_tokens=False).ids


def test_columns_named_like_working_columns_stay(rows_of):
    names = ["found_secrets", "mixed_copies", "mixed_row", "mixed_task", "rank"]
    rows = rows_of([(k, f"text {k} password=abcdef", "a", *names) for k in range(9)],  # an invented password
                   "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for out in (secret_search.redact(rows, rules=secret_search.BASE_RULES), mixing.mixed(rows)):
        assert out.columns == rows.columns
        found = out.collect()
        assert {tuple(r)[3:] for r in found} == {tuple(names)}


def test_line_labels_match_all_labellings():
    scores, stay = np.array([0.4, -1.2, 2.0, 0.1, -0.3]), 0.7
    lines = np.array([3, 2])
    good, same = quality.LineModel(np.zeros(1), stay).marginals(scores, lines)
    at = 0
    for n in lines:
        total, is_good, equal = 0.0, np.zeros(n), np.zeros(n)
        for labels in itertools.product([0, 1], repeat=int(n)):
            pairs = np.array([a == b for a, b in zip(labels, labels[1:])], float)
            weight = np.exp(np.dot(labels, scores[at:at + n]) + stay * pairs.sum())
            total += weight
            is_good += weight * np.array(labels)
            equal[:-1] += weight * pairs
        assert np.allclose(good[at:at + n], is_good / total)
        assert np.allclose(same[at:at + n - 1], equal[:-1] / total)
        at += n


def test_a_text_of_line_breaks_is_scored_in_seconds(rows_of):
    rows = rows_of([(1, "\n" * 3_000_000)], "doc_id long, text string")
    start = time.time()
    assert quality.quality_scores(rows, quality.LineModel(np.zeros(quality.N_FEATURES))).count() == 1
    assert time.time() - start < 40
