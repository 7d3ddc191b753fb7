"""Steps of the near-copy search need little memory beside the rows they are given."""

import tracemalloc

import numpy as np
import pyarrow as pa

from loglake.llm import ngram_join


def _peak(step, *given):
    tracemalloc.start()
    try:
        result = step(*given)
        return result, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_shared_shingles_of_a_large_part():
    rng, rows, expected = np.random.default_rng(1), [], {}
    common = rng.integers(0, 1 << 48, 50, np.uint64)
    for k in range(40):
        shingles = np.concatenate((common[k:k + 2], rng.integers(0, 1 << 48, 50_000, np.uint64)))
        rows.append((shingles.tobytes(), np.array([2 * k, 2 * k + 1]).tobytes(), (np.arange(len(shingles)) % 2).astype(np.uint16).tobytes()))
        for place, shingle in enumerate(common[k:k + 2].tolist()):
            expected.setdefault(shingle, []).append(2 * k + place)
    part = pa.table(dict(zip(("shingles", "ids", "owners"), zip(*rows))))
    found, peak = _peak(ngram_join._shared(3), part)
    pairs = {}
    for owners, shingles, counts in zip(*(found.column(c).to_pylist() for c in ("owners", "shingles", "counts"))):
        for owner, shingle, n in zip(np.frombuffer(owners, np.int64).tolist(), np.frombuffer(shingles, np.uint64).tolist(),
                                     np.frombuffer(counts, np.int32).tolist()):
            pairs.setdefault(shingle, []).append(owner)
            assert n == 2
    assert {s: sorted(o) for s, o in pairs.items()} == {s: o for s, o in expected.items() if len(o) > 1}
    assert peak < 2 * part.nbytes


def test_prefixes_of_many_candidates():
    shingles = np.random.default_rng(2).integers(0, 1 << 48, (1000, 500))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(1000)), pa.array([500] * 1000), pa.array(list(shingles)), pa.array([np.full(500, 1000, np.int32)] * 1000)],
        ["doc_id", "n_shingles", "shingles", "counts"]).slice(10)
    found, peak = _peak(lambda: [(b.column(0)[0].as_py(), len(b), set(b.column(1).to_pylist()) <= set(shingles[b.column(0)[0].as_py()].tolist()))
                                 for b in ngram_join._first_prefixes(80)([batch])])
    assert found == [(k, 101, True) for k in range(10, 1000)]
    assert peak < batch.nbytes / 2
