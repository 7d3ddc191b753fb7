"""Document operators against plain versions, on small and odd rows made up for these tests."""

import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import pytest

from loglake.llm import lm_scores, mixing, ngram_join, packing, quality, secret_search, sharding

DOCS = "doc_id long, text string, source string, copies string, n int"
WORDS = [f"w{k}é" for k in range(400)]
LONG = " ".join(WORDS)
ROWS = [(1, LONG, "a", "x", 1), (2, LONG.upper().replace("É", "é"), "a", None, 2), (3, LONG + " more", "b", None, 3),
        (4, None, None, None, None), (5, "", "b", "", 0), (6, "two words", "b", None, 1), (7, "Two\t\n words", None, None, 1),
        (8, " ".join(WORDS[:60] + ["other"] * 300), "c", None, 1), (9, " " * 50, "c", None, 1),
        (10, "x" * 200_000, "c", None, 1), (10, "x" * 200_000, "c", None, 1), (11, " ".join(WORDS[5:]), "a", None, 1)]


@pytest.fixture(scope="module")
def docs(rows_of):
    return rows_of(ROWS, DOCS)


@pytest.fixture(scope="module")
def no_docs(rows_of):
    return rows_of([], DOCS)


def _groups(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(docs, words, percent):
    found = {r[0]: (r[1], r[2]) for r in ngram_join.similar_groups(docs, words, percent, block=3).collect()}
    assert found == _groups([r[:2] for r in ROWS], words, percent)


def test_near_copies_match_all_pairs_on_whole_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = {r[0]: (r[1], r[2]) for r in ngram_join.similar_groups(docs, 4, 85).collect()}
    assert found == _groups([(r.doc_id, r.text) for r in docs.collect()], 4, 85)


def test_secrets_match_plain_search(rows_of):
    # Invented credentials.
    texts = ["é token = 'abcdef1' x", "secret: token = \"abcdef123\"", "API_KEY=short", "api_key: longer-value AKIA" + "B" * 16,
             "AKIASHORT", "f" * 24 + " " + "0" * 23, "passwd=a1b2c3d4 password='zzzzzz'", None, "", "ghp_" + "a" * 36]
    rows = secret_search.search(rows_of(list(enumerate(texts)), "doc_id long, text string"), "found").collect()
    assert len(rows) == len(texts)
    assign = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    for r in rows:
        text = r.text or ""
        expected = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        expected += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, s.kind, s.end) for s in r.found if s.order < 3] == sorted(expected)
    clean = {r.doc_id: r.text for r in secret_search.redact(rows_of(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert clean[0] == "é [secret]' x" and clean[4] == "AKIASHORT" and clean[7] is None and clean[9] == "[secret]"


def test_private_keys_go_with_their_body(rows_of):
    # Invented keys: random letters between the marks of a key file.
    rng = random.Random(3)
    lines = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=64)) for _ in range(20)] + ["Zm9vYmFy+w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    sealed = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
    body = "\n".join(lines)
    cases = [
        (f"é {begin}\n{body}\n{end}\nafter it", "é [secret]\nafter it"),
        (f"{begin}\r\n" + "\r\n".join(lines) + f"\r\n{end} x", "[secret] x"),
        (f"{begin}\n{sealed}{body}\n{end} x", "[secret] x"),
        ('{"k": "' + "\\n".join([begin, *lines, end]) + '\\n"}', '{"k": "[secret]\\n"}'),
        (f"{begin}\n{body}\n\nOther text follows.", "[secret]\n\nOther text follows."),  # no END line
        (f"{begin}\n{sealed}{body}\nOther text follows.", "[secret]\nOther text follows."),
        ('{"k": "' + "\\n".join([begin, *lines]) + '", "n": 1}', '{"k": "[secret]", "n": 1}'),
        (f"{begin}\n{lines[0]}\n{lines[1][:9]}", "[secret]"),
        (f"{begin} {' '.join(lines[:20])} and more", "[secret] and more"),
        (f"{begin}\n{lines[0]}\nkept text\n{begin}\n{body}\n{end}\nafter", "[secret]\nkept text\n[secret]\nafter"),
        (f"A key starts with {begin} and is secret.", "A key starts with [secret] and is secret."),
        (f"{begin}\n" + f"{lines[0]}\n" * 20000 + end, "[secret]"),
        (f"{begin}\n" + "\n".join(lines[:1] * 20000), "[secret]"),
    ]
    docs = rows_of([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_search.redact(docs).collect()}
    assert [clean[k] for k in range(len(cases))] == [expected for _, expected in cases]


def test_mix_reaches_targets(docs, rows_of, no_docs):
    many = rows_of([(k, "w " * (k % 50 + 1), f"s{k % 4}" if k % 7 else None) for k in range(3000)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(many).collect()
    assert len(rows) == 3000 and sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(many).collect()))
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source_size, r.target] += r.copies * r.size
    assert all(abs(words - target) <= 50 for (_, target), words in taken.items())
    assert abs(sum(t for _, t in taken) - sum(s for s, _ in taken)) < 1
    kept = mixing.mixed(many)
    words = sum(len(r.text.split()) for r in kept.collect())
    assert kept.columns == many.columns and abs(words - sum(taken.values())) <= 250
    assert mixing.mix_sources(docs).count() == len(ROWS) and mixing.mix_sources(no_docs).count() == 0


def test_packing_keeps_every_token(docs, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack_documents(docs, folder, length=64).collect()
    tokens = {i: len(packing.token_ids(t, folder)) + 1 for i, t, *_ in ROWS}
    held, places = Counter(), defaultdict(list)
    for p in pieces:
        held[p.doc_id] += p.length
        places[p.sequence_id].append((p.offset, p.length))
    assert held == {i: n * (2 if i == 10 else 1) for i, n in tokens.items()}
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(no_docs, folder).count() == 0


def test_packing_fills_every_half_empty_sequence(spark):
    """One task's 40 sequences have room for the single short document of each of 40 other tasks."""
    folder = os.environ["TOKENIZER_DIR"]
    long, short = ("a" + " a" * (n - 2) for n in (60, 40))
    assert [len(packing.token_ids(t, folder)) + 1 for t in (long, short)] == [60, 40]
    tasks = [[(k, long) for k in range(40)], *([(k, short)] for k in range(40, 80))]
    docs = spark.sparkContext.parallelize(tasks, len(tasks)).flatMap(list).toDF("doc_id long, text string")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # each file is a task of its own
    try:
        pieces = packing.pack_documents(docs, folder, length=100).collect()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert len(pieces) == 80 and len({p.sequence_id for p in pieces}) == 40


def test_both_token_libraries_agree():
    folder = os.environ["TOKENIZER_DIR"]
    for text in (LONG, "a  b\n\n c'll 12345 ñ😀　x\t", "<|endoftext|> <|", "\r\n  \r\n"):
        assert packing.token_ids(text, folder).tolist() == packing._tokenizer(folder).encode(text, add_special_tokens=False).ids


def test_shards_are_even_and_gapless(rows_of, docs, no_docs):
    # A third of all rows are copies of one text.
    many = rows_of([(k, "copy " * 40 if k % 3 == 0 else f"text {k} " * (k % 37)) for k in range(6000)], "doc_id long, text string")
    rows = sharding.shard_by_bytes(many).collect()
    bytes_, slots = Counter(), defaultdict(list)
    for r in rows:
        bytes_[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == 6000 and max(bytes_.values()) < 1.02 * min(bytes_.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = sharding.shard_by_bytes(docs).collect()
    assert sorted((r.doc_id, r.text_crc32) for r in odd) == sorted((i, zlib.crc32((t or "").encode())) for i, t, *_ in ROWS)
    assert sharding.shard_by_bytes(no_docs).count() == 0


def test_quality_on_held_out_documents(spark, data_root, docs, no_docs):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    held = [r for r in quality.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(labels[r.doc_id] == r.predicted for r in held) > 0.97 * len(held)
    model = quality.LineModel(quality.np.zeros(quality.N_FEATURES))
    assert quality.quality_scores(docs, model).count() == len(ROWS) and quality.quality_scores(no_docs, model).count() == 0


def test_language_model_beats_word_counts_and_counts_exactly(spark, data_root, docs, no_docs):
    rows = lm_scores.document_scores(spark, os.path.join(data_root, "sf0.1")).collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    from pyspark.sql import functions as F

    odd = lm_scores.score_documents(docs, F.col("doc_id") == 8).collect()
    assert {r.doc_id: r.n_tokens for r in odd} == {i: len((t or "").split()) + 1 for i, t, *_ in ROWS}
    assert all(r.score < 0 for r in odd) and lm_scores.score_documents(no_docs, F.lit(False)).count() == 0


def test_scores_do_not_depend_on_how_runs_are_grouped(docs):
    from pyspark.sql import functions as F

    def scores(together):
        found = lm_scores.score_documents(docs.repartition(9), F.col("doc_id") == 8, together=together).collect()
        return sorted((r.doc_id, r.n_known, r.train_tokens, round(r.base_score, 3), round(r.score, 3)) for r in found)
    assert scores(2) == scores(64)
