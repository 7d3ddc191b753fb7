"""Context-tree weighting over bytes, on arrays.

A byte is eight binary decisions. Each decision has a tree of contexts: no bytes before it, the
last one, the last two, and so on to ``depth``. Every context estimates the next bit by
Krichevsky and Trofimov's rule, and weighting mixes the estimates of all depths by how well each
context and all that lie below it would have coded the training text. A context that training
never reached predicts as the one above it does.

A gram is a number of depth + 1 bytes: the last byte before a symbol first, then the ones before
that, and the symbol itself at the end. Training text is spread over tasks by the two bytes before
a symbol: below these, trees are independent. What is left of each goes into the few contexts above.
"""

from __future__ import annotations

import numpy as np

HALF = np.log(0.5)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 7."""
    below = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6))
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) - below


class Level:
    """Counts and estimates of all contexts of one length; the arrays run over its nodes by bit."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, self.counts = grams, counts
        self.node, self.first, self.seen, self.estimate, self.coded = [], [], [], [], []
        symbol = grams & np.uint64(255)
        for k in range(8):
            prefix = grams >> np.uint64(8 - k)
            new = np.ones(len(grams), bool)
            new[1:] = prefix[1:] != prefix[:-1]
            first = np.flatnonzero(new)
            one = (symbol >> np.uint64(7 - k)) & np.uint64(1) == 1
            total = np.add.reduceat(counts, first)
            ones = np.add.reduceat(counts * one, first)
            self.node.append((np.cumsum(new) - 1).astype(np.int32))
            self.first.append(first)
            self.seen.append(total > 0)
            node = self.node[k]
            self.estimate.append((np.where(one, ones[node], (total - ones)[node]) + 0.5) / (total[node] + 1))
            self.coded.append(log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - log_gamma(total + 1) - np.log(np.pi))


def _shorter(grams: np.ndarray) -> np.ndarray:
    """The same symbols after one context byte less."""
    return ((grams >> np.uint64(16)) << np.uint64(8)) | (grams & np.uint64(255))


class Tree:
    """Contexts from those of the given grams up to ones shorter by ``steps`` bytes.

    ``grams`` are distinct and sorted. ``coded`` holds, per gram and bit, the code length of what
    lies below the grams' own contexts; without it these are the deepest ones.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, steps: int, coded: np.ndarray | None = None):
        self.levels, self.rows, self.weights = [Level(grams, counts.astype(float))], [], []
        first = self.levels[0]
        self.coded = first.coded if coded is None else [coded[first.first[k], k] for k in range(8)]
        for _ in range(steps):
            deeper = self.levels[-1]
            up, row = np.unique(_shorter(deeper.grams), return_inverse=True)
            level = Level(up, np.bincount(row, deeper.counts, minlength=len(up)))
            coded, weight = [], []
            for k in range(8):
                parent = level.node[k][row[deeper.first[k]]]
                split = np.bincount(parent, self.coded[k], minlength=len(level.first[k]))
                coded.append(HALF + np.logaddexp(level.coded[k], split))
                weight.append(np.exp(HALF + level.coded[k] - coded[k]))
            self.coded = coded
            self.levels.append(level)
            self.rows.append(row)
            self.weights.append(weight)

    def coded_by_gram(self) -> np.ndarray:
        """Code length of everything at and below the shortest contexts, per gram there and bit."""
        return np.stack([self.coded[k][self.levels[-1].node[k]] for k in range(8)], 1)

    def climb(self, k: int, chance: np.ndarray, seen: np.ndarray, at: np.ndarray, start: int = 0):
        """Mix bit k's chances with the estimates of the contexts above level ``start``."""
        for level, row, weight in zip(self.levels[start + 1:], self.rows[start:], self.weights[start:]):
            at = row[at]
            node, own = level.node[k][at], level.estimate[k][at]
            chance = np.where(seen, weight[k][node] * own + (1 - weight[k][node]) * chance, own)
            seen = level.seen[k][node]
        return chance, seen, at


def log2_chances(grams: np.ndarray, counts: np.ndarray, depth: int, top: Tree | None = None) -> np.ndarray:
    """log2 of each gram's symbol after its context, from training counts (0: only asked for).

    ``top`` holds the contexts of two bytes and less of the whole text; without it the grams are
    the whole text.
    """
    if not len(grams):
        return np.zeros(0)
    tree = Tree(grams, counts, depth - 2)
    if top is None:
        top = Tree(tree.levels[-1].grams, tree.levels[-1].counts, 2, tree.coded_by_gram())
    pairs = np.searchsorted(top.levels[0].grams, tree.levels[-1].grams)
    total = np.zeros(len(grams))
    for k in range(8):
        first = tree.levels[0]
        found = tree.climb(k, first.estimate[k], first.seen[k][first.node[k]], np.arange(len(grams)))
        total += np.log2(top.climb(k, *found[:2], pairs[found[2]])[0])
    return total
