"""Archives by an exact round trip, vector operators against brute force."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from loglake.llm import near_vectors, neighbours, warc

# An invented record inside a page, to be taken for its payload only.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def test_archives_return_every_payload(spark, rows_of, tmp_root):
    pages = [(1, "u", "x" * 1200), (2, "u\r\nWARC-Type: x", "x" * 1200), (3, None, None), (4, "u", RECORD), (5, "u", "a" + RECORD * 2 + "b"),
             (6, "u", "WARC/1.1\r\n" * 3), (7, "u", "WARC/1.1\r\nContent-Length: 99999\r\n\r\n"), (8, "u", "\r\n\r\n"), (9, "u", RECORD[:-4]),
             (10, "u", "é" * 700 + RECORD * 3), (11, "u", "é" * 700 + RECORD * 3)]
    path = os.path.join(tmp_root, "archives")
    warc.write_archives(rows_of(pages, "page_id long, url string, html string").coalesce(2), path)
    found = {r.id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        r = found[f"<urn:page:{i}>"]
        if i in (1, 10):
            assert (r.type, r.refers_to, bytes(r.payload)) == ("revisit", f"<urn:page:{i + 1}>", b"")
        else:
            assert (r.type, r.refers_to, bytes(r.payload)) == ("response", None, (html or "").encode())


def test_archived_pages_match_a_plain_version(spark, rows_of, tmp_root):
    long, other = "é" * 600, "y" * 1000
    pages = [(1, "u", long), (2, "u", long), (2, "u", long), (None, "u", long), (3, "u", "y" * 999), (4, "u", "y" * 999),
             (5, "u", other), (6, "u", None), (None, "u", None), (7, "u", RECORD * 20), (8, "u", RECORD * 20), (9, None, "")]
    rows_of(pages, "page_id long, url string, html string").write.parquet(os.path.join(tmp_root, "pages.parquet"))
    want = []
    for i, _, html in pages:
        body = (html or "").encode()
        ids = [j for j, _, h in pages if h == html and j is not None]
        again = len(body) >= 1000 and i != max(ids)
        want.append((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", max(ids) if again else None))
    got = [tuple(r) for r in warc.archived_pages(spark, tmp_root).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_pages_and_no_vectors(spark, rows_of, tmp_root):
    rows_of([], "page_id long, url string, html string").write.parquet(os.path.join(tmp_root, "pages.parquet"))
    assert warc.archived_pages(spark, tmp_root).count() == 0
    none = rows_of([], "vec_id long, embedding array<double>, label int")
    assert neighbours.nearest(none, none).count() == 0


def _vectors():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((900, 24))
    x[300:600] = x[0] + 0.02 * rng.standard_normal((300, 24))  # a third are near copies
    x[600:650] = x[5]
    rows = [(k, v.tolist(), k % 2 if k < 200 else 0) for k, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    return x, rows + [(900 + k, v, 0) for k, v in enumerate(odd)] + [(950, x[5].tolist(), None)]


def test_near_vectors_match_brute_force(rows_of):
    x, rows = _vectors()
    found = {r.vec_id: r for r in near_vectors.near_vectors(rows_of(rows, "vec_id long, embedding array<double>, label int"), block=100).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:900]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert [found[k].n_links for k in range(900)] == near.sum(1).tolist()
    assert all(found[k].component_id == min([k, *np.flatnonzero(near[k])]) for k in range(900))
    assert all((found[r[0]].n_links, found[r[0]].kept) == (0, True) for r in rows[900:])


def test_long_chain_in_one_bucket_is_one_group(rows_of):
    """Each vector is near only the next one on an arc; ids are dealt at random along it."""
    n, step = 1500, 1e-4
    places = np.random.default_rng(5).permutation(n)
    rows = [(k, [float(np.cos(step * at)), float(np.sin(step * at))], 0) for k, at in enumerate(places)]
    found = near_vectors.near_vectors(rows_of(rows, "vec_id long, embedding array<double>, label int"),
                                      least=float(np.cos(1.5 * step))).collect()
    assert sorted(r.n_links for r in found) == [1, 1] + [2] * (n - 2)
    assert {r.component_id for r in found} == {0} and [r.vec_id for r in found if r.kept] == [0]


def test_finer_buckets_of_large_tables_keep_near_pairs():
    assert [near_vectors.polytopes_for(width) for width in (2, 3, 8, 64, 1024)] == [2, 2, 5, 3, 2]
    rng = np.random.default_rng(4)
    one = near_vectors.unit_rows(rng.standard_normal((1000, 64)))
    away = rng.standard_normal((1000, 64))
    away = near_vectors.unit_rows(away - (away * one).sum(1)[:, None] * one)
    other = 0.98 * one + np.sqrt(1 - 0.98 ** 2) * away  # just near enough
    for polytopes in (2, 3, 4):
        a, b = (near_vectors.bucket_keys(x, 8, 4, polytopes) for x in (one, other))
        assert (a[:, :, None] == b[:, None]).any((1, 2)).mean() > 0.99


def test_links_do_not_depend_on_other_rows(rows_of):
    """Pairs that are just near enough, each under a label of its own, beside a large label or not."""
    rng = np.random.default_rng(6)
    at = rng.uniform(0, 2 * np.pi, 300)
    ends = np.stack([at, at + np.arccos(0.9801)], 1)
    pairs = [(2 * k + i, [float(np.cos(a)), float(np.sin(a))], k) for k, both in enumerate(ends) for i, a in enumerate(both)]
    others = [(1000 + k, [float(np.cos(a)), float(np.sin(a))], -1) for k, a in enumerate(rng.uniform(0, 2 * np.pi, 3000))]
    for rows in (pairs, pairs + others):
        found = near_vectors.near_vectors(rows_of(rows, "vec_id long, embedding array<double>, label int")).where("vec_id < 1000").collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {k: (1, k - k % 2) for k in range(600)}


def test_neighbours_match_brute_force(rows_of):
    x, rows = _vectors()
    vectors = rows_of(rows, "vec_id long, embedding array<double>, label int")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), block=200).collect()
    usable = [*range(900), 950]
    unit = np.vstack([x, x[5:6]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    hits = total = 0
    for q in [*range(0, 900, 50), 950]:
        score = unit @ unit[usable.index(q)]
        best = sorted((k for k in range(901) if usable[k] != q), key=lambda k: (-round(score[k], 12), usable[k]))[:5]
        got = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(got) == 5
        hits += len({usable[k] for k in best} & set(got))
        total += 5
    assert hits >= 0.9 * total
    few = rows_of(rows[:3], "vec_id long, embedding array<double>, label int")
    assert neighbours.nearest(few, few).count() == 6


def _share_compared(x, distance):
    """Comparisons of every tenth vector over both tables, as a share of comparing it with all."""
    rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(x))), pa.array(list(x))], ["id", "vector"])
    homes = [b for b in neighbours._homes(2, 3, 1.0)([rows])]
    held = Counter((t, c) for b in homes for t, c in zip(b.column(2).to_pylist(), b.column(3).to_pylist()))
    asked = rows.take(pa.array(np.arange(0, len(x), 10)))
    visits = [b for b in neighbours._visits(2, 3, 1.0, distance, 0.8)([asked])]
    return sum(held[key] for b in visits for key in zip(b.column(2).to_pylist(), b.column(3).to_pylist())) / len(asked) / len(x)


def test_clustered_vectors_are_compared_with_few_others(rows_of):
    rng = np.random.default_rng(2)
    x = np.repeat(rng.standard_normal((200, 32)), 15, axis=0) + 0.2 * rng.standard_normal((3000, 32))
    table = rows_of([(k, v.tolist()) for k, v in enumerate(x)], "id long, vector array<double>")
    distance = neighbours.usual_distance(table, table.where("id % 10 = 0"), 5, sample=300)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    score = unit[::10] @ unit.T
    score[np.arange(300), np.arange(0, 3000, 10)] = -1
    best = np.argsort(-score, 1)[:, :5]
    exact = np.sqrt(2 - 2 * np.take_along_axis(score, best[:, 4:], 1))
    assert abs(distance - np.quantile(exact, 0.9)) < 1e-6
    assert _share_compared(x, distance) < 0.3

    found = neighbours.nearest(table, table.where("id % 10 = 0"), id_col="id", vector_col="vector").collect()
    right = {(10 * q, int(v)) for q, row in enumerate(best) for v in row}
    assert len(right & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(right)
