"""Grouped packing, source divergence and filter interactions against brute-force versions on small rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import byte_encoding, divergence, encoding, filter_audit, group_packing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Characters around which a byte-level tokenizer treats pieces differently, and one of its special tokens.
TRICKY = [" ", " ", "\n", "\t", "a", "B", "é", "́", "1", ".", ",", "'", "s", "<", "|", "<|endoftext|>", "!", "\x1c", "\x85",
          " ", "　", "語", ""]


@pytest.fixture(scope="session")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(byte_encoding.default_tokenizer())


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    rng = random.Random(3)
    texts = [None, "", *("".join(rng.choices(TRICKY, k=rng.randint(1, 16))) for _ in range(30_000))]
    ids, bounds = byte_encoding.ByteEncoder(byte_encoding.default_tokenizer()).encode(pa.array([*texts, "cut off"]).slice(0, len(texts)))
    whole = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert len(bounds) == len(texts) + 1
    for k, found in enumerate(whole):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == found.ids + [encoding.END_ID], texts[k]


def _check_sequences(pieces, capacity: int) -> None:
    """No gap, no overlap, and no length that needs padding."""
    sequences = defaultdict(list)
    for sequence, offset, length in pieces:
        sequences[sequence].append((offset, length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end and length > 0
            end += length
        assert end == capacity or end < capacity and end & (end - 1) == 0


@pytest.mark.parametrize("capacity", [8, 64, 2048])
def test_lengths_are_packed_whole(capacity):
    rng = np.random.default_rng(capacity)
    for most in (1, 2, capacity // 2, capacity, 3 * capacity):
        for size in (1, 2, 50):
            lengths = rng.integers(1, most + 1, size)
            rows = group_packing.pack_lengths(lengths, capacity)
            covered = defaultdict(list)
            for doc, start, length, *_ in rows.tolist():
                covered[doc].append((start, length))
            for doc, n in enumerate(lengths.tolist()):
                end = 0
                for start, length in sorted(covered[doc]):
                    assert start == end
                    end += length
                assert end == n
            _check_sequences(rows[:, [3, 4, 2]].tolist(), capacity)


def test_documents_are_packed_in_groups(docs, rows, tokenizer):
    expected = {r[0]: np.array(e.ids + [encoding.END_ID], "<u4") for r, e in zip(
        rows, tokenizer.encode_batch([r[1] or "" for r in rows], add_special_tokens=False))}
    found = group_packing.pack_groups(docs.union(docs), byte_encoding.default_tokenizer(), 256, 5_000).collect()
    covered = Counter()
    for r in found:
        assert bytes(r.ids) == expected[r.doc_id][r.start:r.start + r.length].tobytes() and r.doc_tokens == len(expected[r.doc_id])
        covered[r.doc_id] += r.length
    assert covered == {doc: 2 * len(ids) for doc, ids in expected.items()}
    _check_sequences([(r.sequence_id, r.offset, r.length) for r in found], 256)
    assert group_packing.pack_groups(docs.limit(0), byte_encoding.default_tokenizer()).count() == 0


# ---- source divergence


def _divergence(rows: list[tuple], least: int, most: int) -> set[tuple]:
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = {s: c for (at, s), c in groups.items() if at == lang}

        def shares(counts: Counter) -> dict:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, each = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, p in each.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in each.items() if o != s]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out.update((lang, s, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(found))
    return out


def test_divergence_equals_brute_force(spark, folder, monkeypatch):
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma", "été", "日本", "x", "y2z", "DELTA", "ß", "omega"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", "", None, "hot", "hot"]),
             rng.choice([" ", "\n", "--", "\x00"]).join(rng.choices(words, weights=range(1, 11), k=rng.randint(0, 40)))) for _ in range(300)]
    rows += [("fr", "only", "alpha"), ("es", "a", None), ("es", "b", " 12 "), ("en", "silent", ""), ("de", "long", "beta " * 50_000)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, n int, term int")
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    found = divergence.source_divergence(table, folder + "/some", 12, 4).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _divergence(rows, 12, 4)
    assert divergence.source_divergence(table.limit(0), folder + "/none").count() == 0


def test_distances_are_the_same_in_small_column_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    cells = [(s, t, int(rng.integers(1, 9))) for s in "abcde" for t in range(30) if rng.random() < 0.7]
    rows = pa.table({"lang": ["en"] * (5 + len(cells)), "source": [*"abcde", *(s for s, _, _ in cells)],
                     "term": [None] * 5 + [str(t) for _, t, _ in cells], "share": [1, 2, 3, 4, 5, *(n for *_, n in cells)]})
    whole = divergence._distances(rows)
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", 7)
    assert divergence._distances(rows).equals(whole)


def test_shares_are_exact_for_large_counts(spark):
    from pyspark.sql import functions as F

    n, total, terms = 9_000_000_000_000_000, 90_000_000_000_000_007, 12_345_678
    found = spark.range(1).select(divergence.share(F.lit(n), F.lit(total), F.lit(terms))).first()[0]
    assert found == 1 + 10**9 * (n + 5) // (total + 5 * terms)


# ---- filter interactions


def _fails(text: str) -> set[str]:
    words = WORD.findall(text)
    capitals = sum("A" <= c <= "Z" for c in text)
    return {f for f, bad in zip("ABCD", (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text),
                                         re.search(r"[#$%&*|]", text))) if bad}


def _interactions(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    first = {}
    for doc, _, text in rows:
        first[text or ""] = min(doc, first.get(text or "", doc))
    judged = [(lang or "", _fails(text or "") | ({"E"} if doc > first[text or ""] else set()), *labels.get(doc, (0, 0)))
              for doc, lang, text in rows]
    out, removals = {}, Counter()
    for part in {j[0] for j in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [j[1:] for j in judged if j[0] == part]
            for k, f in enumerate(order):
                gone = [j for j in left if f in j[0]]
                failing = sum(f in j[1] for j in judged if j[0] == part)
                alone = sum(j[1] == {f} for j in judged if j[0] == part)
                left = [j for j in left if f not in j[0]]
                removals[part, f] += len(gone)
                out[part, order, k + 1] = (len(left), len(gone), failing - len(gone), alone,
                                           sum(j[1] == 1 for j in gone), sum(j[2] == 1 for j in gone))
    return {key: (*v, removals[key[0], key[1][key[2] - 1]]) for key, v in out.items()}


def test_filter_interactions_equal_brute_force(spark, folder):
    rng = random.Random(9)
    texts = [None, "", " \n ", "WORD " * 120, "a # b", *(" ".join(
        rng.choice(["Up", "UP", "low", "é", "$"][:rng.randint(2, 5)]) + str(rng.randint(0, rng.choice([20, 5000])))
        for _ in range(rng.choice([30, 99, 100, 101, 200]))) for _ in range(40))]
    rows = [(i, rng.choice(["en", "de", None, ""]), rng.choice(texts)) for i in rng.sample(range(1000), 200)]
    rows += rows[:3] + [(2000, "xx", "only here " * 40_000)]
    labels = {r[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows if rng.random() < 0.6}
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, lang string, text string, mask int, part int")
    marks = spark.createDataFrame([(d, *v, 0) for d, v in labels.items()], "doc_id long, quality int, toxic int, good int")
    found = filter_audit.filter_interactions(docs, marks.union(marks), folder + "/some").collect()
    expected = _interactions(rows, labels)
    assert len(found) == len(expected)
    assert {tuple(r[:3]): tuple(r[3:10]) for r in found} == expected
    assert filter_audit.filter_interactions(docs.limit(0), marks, folder + "/none").count() == 0


def test_rows_without_an_id_are_no_copies(spark, folder):
    docs = spark.createDataFrame([(None, "t"), (None, "t"), (1, "t"), (2, "t")], "doc_id long, text string").selectExpr("*", "'en' lang")
    masks = filter_audit.failure_masks(docs, folder + "/masks").collect()
    assert sorted((r.doc_id or 0, r.mask & filter_audit.COPY_BIT) for r in masks) == [(0, 0), (0, 0), (1, 0), (2, filter_audit.COPY_BIT)]
