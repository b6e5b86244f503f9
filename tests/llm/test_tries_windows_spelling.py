"""Prefix tries, window packing and spelling variants against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetwatch.llm import spelling, window_packing
from fleetwatch.llm.prefix_trie import prefix_trie

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TURNS = "conv_id bigint, turn int, role string, text string, depth int"


def made_up_turns() -> list[tuple]:
    """Conversations with shared beginnings, copies, one long one, and odd rows."""
    r, rows = random.Random(5), []
    for conv in range(60):
        for turn in range(r.randint(1, 6)):
            rows.append((conv, turn, "user" if turn % 2 else None, ["hello there", "how are you", "", None][r.choice([0, 0, 0, 1, 2, 3])], 1))
    rows += [(100 + c, t, "user", f"step {t}", 1) for c in range(3) for t in range(300)]
    rows += [(200, None, "user", "first", 1), (200, 3, "user", "b", 1), (200, 3, "user", "a", 1), (200, 3, "user", "a", 1), (None, 1, "user", "lost", 1)]
    return rows


def expected_trie(rows: list[tuple], more: list[int]) -> Counter:
    turns = defaultdict(list, {c: [] for c in more})
    for c, t, role, text, _ in rows:
        if c is not None:
            turns[c].append((t is not None, t or 0, role or "", text or ""))
    said = {c: tuple(x[2:] for x in sorted(t)) for c, t in turns.items()}
    members = defaultdict(list)
    for c, t in sorted(said.items()):
        for d in range(len(t) + 1):
            members[t[:d]].append(c)
    children = Counter(node[:-1] for node in members if node)
    out = Counter()
    for node, convs in members.items():
        under = [u for u in members if u[: len(node)] == node]
        saved = sum((len(members[u]) - 1) * len(u[-1][1].split()) for u in under if u)
        ends = ",".join(str(c) for c in convs if said[c] == node)
        out[(
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node],
            sum(not children[u] for u in under), saved, hashlib.sha256(ends.encode()).hexdigest(),
        )] += 1
    return out


def test_prefix_trie(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, TURNS)
    silent = spark.createDataFrame([(300,), (301,), (5,), (None,)], "conv_id bigint")
    assert Counter(map(tuple, prefix_trie(turns, silent).collect())) == expected_trie(rows, [300, 301])


def test_prefix_trie_of_one_conversation_and_of_none(spark):
    rows = [(7, 1, "user", "a b", 1), (7, 2, None, "c", 1)]
    assert Counter(map(tuple, prefix_trie(spark.createDataFrame(rows, TURNS)).collect())) == expected_trie(rows, [])
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_prefix_trie_keeps_every_node_of_many_unlike_conversations(spark):
    n, turns = 4000, 3
    rows = [(c, t, "user", f"{c} {t}", 1) for c in range(n) for t in range(turns)]
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS)).where("depth > 0").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children").collect()
    assert Counter(map(tuple, nodes)) == Counter((c, t + 1, 0 if t == 0 else c, 1, int(t < turns - 1)) for c in range(n) for t in range(turns))


def test_word_encoder_equals_the_library():
    encoder, library = window_packing.WordEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    r = random.Random(3)
    signs = "ab Z'sst,.\t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　́ﬁéΣİ19²!?<|>😀한"
    for _ in range(3000):
        text = "".join(r.choices(signs, k=r.randint(0, 14))) + r.choice(["", "", "<|endoftext|>x", "it's"])
        assert next(encoder.encode([text])).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_plain_words_are_encoded_without_the_library(monkeypatch):
    encoder, library = window_packing.WordEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    monkeypatch.setattr(encoder, "_tokenizer", None)
    r = random.Random(5)
    texts = ["".join(r.choices("abestÀÿß 'sSLve19_-.,“…\n×<|", k=60)) for _ in range(500)] + ["", "It's 2 o'clock, isn't it?"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_fullest_window_equals_all_subsets():
    r = random.Random(4)
    for _ in range(300):
        lengths, room = [r.randint(1, 30) for _ in range(r.randint(0, 8))], r.randint(0, 60)
        sums = {sum(s) for n in range(len(lengths) + 1) for s in itertools.combinations(lengths, n)}
        taken = window_packing.fullest(Counter(lengths), room)
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)
        assert all(n <= lengths.count(k) for k, n in taken.items())


@pytest.mark.parametrize("capacity", [8, 64, 4096])
def test_windows_hold_every_token_once_without_padding(spark, capacity):
    r = random.Random(6)
    texts = [None, "", " \n ", "a", "a", "<|endoftext|>", "z" * 20_000, "\t" * 1_000_000]
    texts += [" ".join(r.choices(["red", "Green", "blue-ish", "4711"], k=r.randint(1, 400))) for _ in range(80)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, offset int").repartition(2)
    pieces = window_packing.pack_windows(documents, VOCABULARY, capacity=capacity).collect()
    library, by_doc, by_window = Tokenizer.from_file(VOCABULARY), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_window[p.sequence_id].append((p.offset, p.length))
    assert set(by_doc) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for placed in by_window.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]]
        assert ends[-1] == capacity or ends[-1] < capacity and ends[-1].bit_count() == 1
    assert window_packing.pack_windows(documents.limit(0), VOCABULARY).count() == 0


def one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_variants(words: list[str | None], least: int) -> set[tuple]:
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= least and k >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=w) for w in n}
    form = {w: best[w] if n[best[w]] >= 2 * n[w] else None for w in n}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize(("least", "list_words"), [(5, 200_000), (1, 200_000), (5, 40)])
def test_spelling_variants(spark, monkeypatch, least, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)  # small lists are split like large ones
    r = random.Random(7)
    words = [None, None, None, "", "", "", *["colour"] * 50, *["color"] * 9, *["coler"] * 4, *["colr"] * 3, *["😀lour"] * 3, *["x" * 3000] * 3, *["x" * 3001] * 7]
    words += ["".join(r.choices("abé", k=r.randint(1, 8))) for _ in range(4000)]
    got = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), min_length=least).collect()
    want = expected_variants(words, least)
    assert len(got) == len(want)
    assert set(map(tuple, got)) == want


def test_word_runs(spark):
    rows = [(1, "Über STRASSE, e-mail"), (2, None), (3, ""), (4, "日本 éa")]
    got = spelling.word_runs(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [tuple(x) for x in got] == [(1, w) for w in ("Über", "strasse", "e", "mail")] + [(4, "éa")]
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
