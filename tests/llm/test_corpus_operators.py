"""Corpus operators against brute-force versions, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from fleetwatch.llm import bpe, components, embeddings, exact_dedup, language_model, line_dedup, near_dedup, packing
from fleetwatch.llm import personal_data, quality, substrings

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(seed: int, n: int, vocabulary: int = 4000) -> list[str]:
    r = random.Random(seed)
    return [f"w{int(vocabulary * r.random() ** 3)}é"[: r.randint(2, 7)] + str(r.randint(0, 30)) for _ in range(n)]


def texts() -> list[tuple[int, str | None]]:
    """Plain texts, exact and near copies, shared passages, and odd rows."""
    base, passage = prose(1, 120), prose(2, 40)
    near = [*base[:60], "changed", *base[61:]]
    rows = [None, "", " \t\n ", "one", "one", "a b c d e f g", " ".join(base), " ".join(base), " ".join(near),
            " ".join(prose(3, 50) + passage + prose(4, 50)), "\n".join([" ".join(passage), " ".join(prose(5, 30))]),
            " ".join(["again"] * 200), " ".join(prose(6, 6000)), "日本語 テスト 😀 <|endoftext|> x", "x" * 5000,
            "\n".join([" ".join(prose(7, 20)), "", " ".join(prose(7, 20)[::-1]), " ".join([*prose(7, 20), "more"])])]
    return list(enumerate(rows)) + [(20 + i, " ".join(prose(100 + i, 30))) for i in range(10)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "made up", len(t or ""), 1) for i, t in texts()]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, block int"
    return spark.createDataFrame(rows, columns).repartition(3)


OPERATORS = {
    "exact": lambda d: exact_dedup.exact_duplicates(d),
    "lines": lambda d: line_dedup.drop_similar_lines(d),
    "passages": lambda d: substrings.drop_repeated_passages(d),
    "near": lambda d: near_dedup.near_duplicates(d),
    "model": lambda d: language_model.score_documents(d, "doc_id", "text", F.col("doc_id") % 3 != 1),
    "personal": lambda d: personal_data.find_personal_data(d),
    "packing": lambda d: packing.pack(d, VOCABULARY),
    "quality": lambda d: quality.score_quality(d, d.select("doc_id", F.lit(1).alias("quality")), F.lit(True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_an_empty_result(documents, name):
    assert OPERATORS[name](documents.limit(0)).count() == 0


def test_exact_duplicates(documents):
    groups = Counter(t or "" for _, t in texts())
    last = {t or "": i for i, t in texts()}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(documents, salts=2).collect()}
    assert got == {i: (last[t or ""], groups[t or ""], last[t or ""] == i) for i, t in texts()}


def test_similar_lines(documents):
    lines = [(i, j, set(WORD.findall(line))) for i, t in texts() if t is not None for j, line in enumerate(t.split("\n"))]
    want = {}
    for n, (i, j, words) in enumerate(lines):
        for a, b, others in lines[:n]:
            if words and len(words & others) >= 0.8 * len(words | others) - 1e-9:
                want.setdefault(i, []).append((j, a, b))
                break
    result = line_dedup.drop_similar_lines(documents).collect()
    assert {r.doc_id: [tuple(x) for x in r.removed] for r in result if r.removed} == want
    original = dict(texts())
    for r in result:
        gone = {j for j, *_ in want.get(r.doc_id, [])}
        text = original[r.doc_id]
        assert r.text == (None if text is None else "\n".join(x for j, x in enumerate(text.split("\n")) if j not in gone))


def test_many_lines_that_differ_in_one_word_make_few_pairs(spark, monkeypatch):
    pairs, write = [], line_dedup.stored

    def counted(df, purpose):
        table = write(df, purpose)
        pairs.append(table.count() if purpose == "line-pairs" else 0)
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    # made-up notices, alike but for a number
    rows = [(i, f"this made up notice number {i} stands here only for the test of large groups") for i in range(400)]
    result = line_dedup.drop_similar_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: [tuple(x) for x in r.removed] for r in result} == {i: [(0, 0, 0)] if i else [] for i in range(400)}
    assert sum(pairs) < 2 * len(rows)


def test_encoding_matches_the_library_and_decodes_back(documents):
    library = tokenizers.Tokenizer.from_file(VOCABULARY)
    r = random.Random(8)
    odd = ["".join(r.choice("ab \n'slé1日!😀_²\x85\x1c\t") for _ in range(50)) for _ in range(300)] + [t or "" for _, t in texts()]
    for text, ids in zip(odd, bpe.vocabulary(VOCABULARY).encode(odd)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    ids = documents.select("text", bpe.encode(F.col("text"), VOCABULARY).alias("ids"))
    assert ids.where(bpe.decode(F.col("ids"), VOCABULARY) != F.coalesce("text", F.lit(""))).count() == 0


def test_packing_places_every_token_once(documents):
    library = tokenizers.Tokenizer.from_file(VOCABULARY)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts()}
    rows = packing.pack(documents, VOCABULARY).collect()
    places = Counter((r.sequence_id, r.offset + k) for r in rows for k in range(r.length))
    assert max(places.values()) == 1 and max(at for _, at in places) < 1024
    assert {s: sum(1 for q, _ in places if q == s) for s in {r.sequence_id for r in rows}} == {
        s: 1 + max(at for q, at in places if q == s) for s in {r.sequence_id for r in rows}
    }
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and (r.piece == 0 or r.length == 1024)
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))


def test_fit_wastes_little():
    r = random.Random(4)
    counts = Counter(r.randint(1, 1024) for _ in range(50_000))
    used = max(first + n for _, _, n, first, _ in packing.fit(counts, 1024))
    assert used <= 1.002 * sum(k * n for k, n in counts.items()) / 1024


def test_language_model(documents):
    tokens = {i: [*WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), 0] for i, t in texts()}
    counts = Counter(w for i, ws in tokens.items() if i % 3 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for r in OPERATORS["model"](documents).collect():
        mine = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in mine)
        assert (r.held_out, r.n_tokens, r.n_known) == (r.doc_id % 3 == 1, len(mine), sum(counts[w] > 0 for w in mine))
        assert r.train_tokens == total and r.base_score == pytest.approx(base) and math.isfinite(r.score) and r.score < 0


def test_repeated_passages(documents):
    words = {i: WORD.findall(t or "") for i, t in texts()}
    first: dict[tuple, int] = {}
    for i, ws in words.items():
        for j in range(len(ws) - 12):
            first.setdefault(tuple(ws[j : j + 13]), i)
    for r in substrings.drop_repeated_passages(documents).collect():
        ws = words[r.doc_id]
        stays = [True] * len(ws)
        for j in range(len(ws) - 12):
            if first[tuple(ws[j : j + 13])] < r.doc_id:
                stays[j : j + 13] = [False] * 13
        assert (r.text, r.n_words) == (" ".join(w for w, s in zip(ws, stays) if s), len(ws))


def test_index_search_on_random_passages():
    r = np.random.default_rng(3)
    sizes = r.integers(4, 12, 200)
    words, owner = r.integers(0, 3, sizes.sum()).astype(np.uint32), r.integers(0, 99, 200)
    at = np.cumsum(sizes) - sizes
    windows = [(tuple(words[a + j : a + j + 4]), o) for a, s, o in zip(at, sizes, owner) for j in range(s - 3)]
    least: dict[tuple, int] = {}
    for w, o in windows:
        least[w] = min(o, least.get(w, 99))
    assert substrings.earliest_owner(words, sizes, owner, 4).tolist() == [least[w] for w, _ in windows]


def test_near_duplicates(documents):
    groups = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(documents).collect()}
    assert groups[6] == groups[7] == groups[8] == 6 and groups[0] == groups[1] == 0 and groups[4] == 3
    alone = set(groups) - {0, 1, 3, 4, 6, 7, 8}
    assert all(groups[i] == i for i in alone)


@pytest.mark.parametrize("repeats", [2, 5, 10])
def test_near_duplicates_with_edits_in_the_first_repeat_of_a_passage(spark, repeats):
    passage = [f"p{i}" for i in range(100)]  # made-up words
    edited = [f"new{i}" if i in (20, 50, 80) else w for i, w in enumerate(passage)]
    rows = [(1, " ".join(passage * repeats)), (2, " ".join(edited + passage * (repeats - 1)))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == {1: 1, 2: 1}


def test_common_chain_is_the_longest_within_the_band():
    r = np.random.default_rng(9)
    for _ in range(200):
        a, b = (r.integers(0, 4, r.integers(0, 30)).astype(np.uint64) for _ in "ab")
        band = int(r.integers(0, 31))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                match = best[i, j] + 1 if x == y and abs(i - j) <= band else 0
                best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], match)
        assert near_dedup.common_chain(a, b, band) == best[-1, -1]


def test_parity_sketches_never_exceed_the_differences():
    rng = np.random.default_rng(4)
    for size in (0, 5, 200, 5000):
        a, b = (np.unique(rng.integers(0, 2 * size + 1, size).astype(np.uint64)) for _ in "ab")
        bits = int(np.bitwise_count((near_dedup.parity(a) ^ near_dedup.parity(b)).view(np.uint64)).sum())
        assert bits <= len(np.setxor1d(a, b))


def test_large_groups_of_near_duplicates_stay_whole_and_apart(spark):
    families = [[f"f{f}w{i}" for i in range(120)] for f in range(3)]
    rows = []
    for n in range(240):  # made-up texts: copies of three texts, each with one word of its own
        copy = list(families[n % 3])
        copy[n // 3] = f"own{n}"
        rows.append((n, " ".join(copy)))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == {n: n % 3 for n in range(240)}


def test_connected_components(spark):
    r = random.Random(5)
    links = [(r.randint(0, 300), r.randint(0, 300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(60)]
    least = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted(least.items())


def test_quality_learns_a_visible_difference(spark):
    rows = [(i, " ".join(w + "!!" * (i % 2) for w in prose(i, 60)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, bad int")
    labels = docs.select("doc_id", (1 - F.col("bad")).alias("quality"))
    scores = quality.score_quality(docs, labels, F.col("doc_id") < 300).where("doc_id >= 300").collect()
    assert len(scores) == 100 and sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scores) >= 95


def test_near_duplicate_vectors(spark):
    r = np.random.default_rng(6)
    centres = r.normal(size=(40, 8))
    points = [*(centres[r.integers(0, 40, 300)] + r.normal(scale=0.25, size=(300, 8))), *[centres[0]] * 30]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 8), (902, [math.nan] * 8), (903, [None] + [1.0] * 7)]
    x = np.array(points)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.array([label[n].min() for n in near])
    want = {i: (int(n.sum()) - 1, int(label[i])) for i, n in enumerate(near)} | {i: (0, i) for i in range(900, 904)}
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = embeddings.near_duplicate_vectors(frame).collect()
    assert {q.vec_id: (q.n_links, q.component_id) for q in found} == want


def test_personal_data(spark):
    # Made-up addresses, numbers and a made-up token.
    text = "mail a.b@example.com or @x.y@z.org, call +1 (212) 555-0100, card 4111 1111 1111 1111, ip 10.0.0.300 10.0.0.30"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "v1.2.3, 5 apples")], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [text[s.start : s.end] for s in rows[1].fixed] == [
        "a.b@example.com", "x.y@z.org", "+1 (212) 555-0100", "4111 1111 1111 1111", "10.0.0.30"
    ]
    assert set(rows[1].fixed) <= set(rows[1].spans) and not rows[2].spans and not rows[3].spans


def test_long_secrets_are_found_whole(spark):
    token = '"eyJ' + "aB3dE6gH." * 60 + '"'  # a made-up token
    docs = spark.createDataFrame([(1, f"token ={token} end")], "doc_id bigint, text string")
    (row,) = personal_data.find_personal_data(docs).collect()
    assert [(s.kind, s.start, s.end) for s in row.spans] == [("secret", 7, 7 + len(token))]


def test_the_form_labeler_rejects_some_proposals():
    # Made-up values: each pair has a well-formed one and one that only fits the loose pattern.
    pairs = [("(212) 555-0147", "212.555 0147"), ("jo.d [at] site [dot] org", "jo.d [at) site (dot] org"),
             ('="k3y9Zq81LmN0pT7x"', '="container-fluid"'), ("219-45-6780", "111-11-1111")]
    for good, bad in pairs:
        votes = [[cell & 1 for *_, cell in personal_data.proposed_spans(text, [])] for text in (good, bad)]
        assert votes == [[1], [0]], (good, bad)


def test_vectors_of_many_blocks_are_compared_in_turns(spark, monkeypatch):
    for setting, value in {"BLOCK": 32, "GROUPS": 5, "GROUP_BLOCKS": 3, "TURN_VECTORS": 1}.items():
        monkeypatch.setattr(embeddings, setting, value)
    turns, stored = [], embeddings.stored
    monkeypatch.setattr(embeddings, "stored", lambda df, purpose: (turns.append(purpose), stored(df, purpose))[1])
    r = np.random.default_rng(3)
    points = np.repeat(r.normal(size=(150, 16)), 4, axis=0) + r.normal(size=(600, 16)) * 0.25
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id bigint, embedding array<double>")
    found = {row.vec_id: row.n_links for row in embeddings.near_duplicate_vectors(frame).collect()}
    assert found == dict(enumerate(((unit @ unit.T >= 0.9).sum(1) - 1).tolist())) and sum(found.values()) > 0
    assert turns.count("vector-links") > 1
