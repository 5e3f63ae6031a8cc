"""Each corpus tool against a brute-force version, an exact round trip or held-out accuracy, on small rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import (classifier, decontamination, encoding, lattice, lines, packing, quotations, records, rules,
                          similarity, urls)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="session")
def ids(rows) -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(encoding.default_tokenizer()).encode_batch([r[1] or "" for r in rows], add_special_tokens=False)
    return {r[0]: np.array(e.ids + [encoding.END_ID], "<u4") for r, e in zip(rows, whole)}


def test_records_round_trip(docs, ids, folder):
    index = records.with_starts(records.write_records(docs, folder, encoding.default_tokenizer()))
    start = 0
    found = {r.doc_id: r for r in records.read_records(index).collect()}
    for doc_id in sorted(ids):
        assert found[doc_id].start == start and bytes(found[doc_id].ids) == ids[doc_id].tobytes()
        start += len(ids[doc_id])
    assert records.read_records(index.where("doc_id % 100 = 3")).count() == sum(i % 100 == 3 for i in ids)
    assert records.write_records(docs.limit(0), folder + "/none", encoding.default_tokenizer()).count() == 0


def test_damaged_record_is_found():
    data = bytearray(records.frame(b"some ids"))
    assert bytes(records.unframe(memoryview(data), 0)) == b"some ids"
    data[13] ^= 1
    with pytest.raises(ValueError):
        records.unframe(memoryview(data), 0)


def test_packing_is_gapless_and_whole(docs, ids):
    sequences: dict[int, list] = {}
    for r in packing.pack(docs, encoding.default_tokenizer(), capacity=256).collect():
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert bytes(r.ids) == part.tobytes() and len(part) == r.length and r.start == 256 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(n for p in sequences.values() for _, n in p) == sum(map(len, ids.values()))


def test_best_fit_closes_the_fullest():
    bins = packing.BestFit(capacity=10, open_limit=2)
    assert [bins.place(n) for n in (6, 7, 3, 4, 9, 8)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0)]
    assert bins.place(9) == (4, 0) and bins.place(1) == (4, 9)  # the limit closed an earlier one


def test_rule_measurements(docs, rows):
    def brute(text):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        said = [line for line in (text or "").split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(said) - len(set(said)),
                len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}))

    ledger = rules.ledger(docs).collect()
    expected = {r[0]: brute(r[1]) for r in rows}
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger} == expected
    assert all(bool(r.failures & 1) == (r.n_words < 50) for r in ledger)


def test_ablation_counts(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    found = {r.rule: (r.n_failed, r.n_only_this) for r in rules.ablation(ledger, rules.BASE).collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_lattice_sums_all_segmentations(docs, rows, folder):
    texts, weights, is_byte = lattice.read_pieces(lattice.default_vocabulary())
    pieces, known = lattice.Pieces(texts, weights, -9.0), dict(zip(texts, weights))

    def brute(word):
        total = [1.0]
        for end in range(1, len(word) + 1):
            p = sum(total[i] * math.exp(known[word[i:end]]) for i in range(end) if word[i:end] in known)
            if word[end - 1] not in known:
                p += total[end - 1] * math.exp(-9.0 * len(word[end - 1].encode()))
            total.append(p)
        return math.log(total[-1])

    words = ["the", "lattice", "zéx,", "字x", "o", "the"]
    assert np.allclose(pieces.log_probability(pa.array(words)), [brute("▁" + w) for w in words])

    tokens = {r[0]: WORD.findall(lower(r[1])) + ["\n"] for r in rows}
    count = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    n, distinct = sum(count.values()), len(count)
    for r in lattice.score_documents(docs, folder, lattice.default_vocabulary()).collect():
        ws = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(count[w] > 0 for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in ws), rel_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)


def test_line_dedup_equals_brute_force(docs, rows, folder):
    seen, expected = [], {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        gone = []
        for k, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            if len(words) >= lines.LEAST_WORDS:
                words = set(words)
                if any(100 * len(words & s) >= 80 * len(words | s) for s in seen):
                    gone.append(k)
                seen.append(words)
        expected[doc_id] = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
    found = lines.drop_repeated_lines(docs, folder)
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert found.columns == [*docs.columns, "removed_lines"]


def test_line_dedup_of_many_near_copies(spark, folder):
    """Lines made up for the test: copies of three texts with a fifth or less of their words changed, and lines of few distinct words."""
    random = np.random.default_rng(5)
    texts = []
    for k in range(240):
        words = [f"w{k % 3}x{i}" for i in range(20 + 15 * (k % 3))]
        for i in random.choice(len(words), random.integers(0, len(words) // 5 + 1), replace=False):
            words[i] = random.choice(["the", "of", f"new{random.integers(60)}", words[0]])
        texts.append(" ".join(words))
    texts += [" ".join((["ha", "ho", "hi", "he", "hu"][:n] * 20)[:25]) for n in (1, 2, 4, 5, 4)]
    order = random.permutation(len(texts))
    seen, expected = [], {}
    for doc_id, k in enumerate(order):
        words = set(texts[k].split())
        expected[doc_id] = [0] if any(100 * len(words & s) >= 80 * len(words | s) for s in seen) else []
        seen.append(words)
    docs = spark.createDataFrame([(i, texts[k]) for i, k in enumerate(order)], "doc_id long, text string")
    found = lines.drop_repeated_lines(docs, folder + "/copies").select("doc_id", "removed_lines").collect()
    assert {r.doc_id: r.removed_lines for r in found} == expected


def test_similar_lines_share_a_run_of_words_and_others_do_not(spark):
    random, sets = np.random.default_rng(9), []
    for k in range(600):
        words = random.choice(1 << 30, 4 + k % 60, replace=False).tolist()
        union = len(words)
        gone = set(random.choice(union, random.integers(0, union // 5 + 1), replace=False).tolist())
        for i, kept in enumerate((lambda w: True, lambda w: w not in gone)):
            mine = [w for j, w in enumerate(words) if kept(j)]
            sets.append((2 * k + i, len(mine), mine))
    # two neighbours in common, and nothing else
    sets += [(k, 30, [1, 2, *(1000 * k + i for i in range(28))]) for k in range(2000, 2050)]
    found: dict[int, set] = {}
    for r in lines.runs(spark.createDataFrame(sets, "class long, n int, words array<int>")).collect():
        found.setdefault(r["class"], set()).add(r.run)
    for (a, n, _), (b, m, _) in zip(sets[:1200:2], sets[1:1200:2]):
        assert m < 4 or found[a] & found[b], (n, m)
    assert sum(map(len, (found[k] for k in range(2000, 2050)))) == len(set().union(*(found[k] for k in range(2000, 2050))))


def test_line_dedup_leaves_one_table(docs, tmp_path):
    lines.drop_repeated_lines(docs, f"{tmp_path}/lines")
    assert [p.parent.name for p in (tmp_path / "lines").rglob("_SUCCESS")] == ["removed"]


def test_line_dedup_takes_short_notices(spark, folder):
    # made-up notices: one of nine words, a copy of it with other case, one of ten words and a copy with another word at its end
    notice, terms = "Sign up here to get our news every week", "All texts on this page may be shared by readers"
    docs = spark.createDataFrame([(1, f"{notice}\nRead more\n{terms}"), (2, f"{notice.upper()}\nRead more"),
                                  (3, f"Read more\n{terms[:-7]}students\nSign up here today")], "doc_id long, text string")
    docs = docs.selectExpr("*", "doc_id AS its_id", "text AS gone", "1 AS text_hash", "2 AS lines", "3 AS doc")  # names used inside
    found = lines.drop_repeated_lines(docs, folder).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {1: [], 2: [0], 3: [1]}


def linked_groups(rows) -> dict[int, tuple[int, int]]:
    """Each document's number of shingles and the least id that links lead to."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(least)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    return {i: (len(sets[i]), least[i]) for i in sets}


def test_near_duplicates_equal_brute_force(docs, rows, folder):
    found = similarity.near_duplicates(docs, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_groups(rows)


def test_regions_with_the_same_documents_count_once(spark):
    front = spark.createDataFrame([(c, r) for r in (5, 6, 7) for c in (1, 2, 3)] + [(1, 4), (1, 8), (2, 8), (4, 9), (2, 9)],
                                  "class long, region long")
    assert {tuple(r) for r in similarity.regions(front).collect()} == {(5, 3), (8, 2), (9, 2)}


def test_near_duplicates_leave_one_table(docs, tmp_path):
    similarity.near_duplicates(docs, f"{tmp_path}/groups")
    assert [p.parent.name for p in (tmp_path / "groups").rglob("_SUCCESS")] == ["found"]


def test_near_copies_among_texts_with_one_passage(spark, folder):
    """Regions of many documents that share a passage, most of them unrelated, some linked only through others."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage, texts = [word() for _ in range(12)], []
    for _ in range(50):
        words = passage + [word() for _ in range(rng.randint(4, 60))]
        texts.append(words)
        for _ in range(rng.choice([0, 0, 0, 2, 4])):
            words = words.copy()
            words[rng.randrange(12, len(words))] = word()
            texts.append(words)
    rng.shuffle(texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    expected = linked_groups(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert 50 <= len({c for _, c in expected.values()}) < len(rows)


def test_bitmaps_differ_in_no_more_bits_than_their_sets():
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 1 << 58, n).astype(np.uint64) for n in (0, 1, 40, 700, 5000, 40_000)]
    sets += [np.unique(np.concatenate((s[len(s) // 10:], rng.integers(0, 1 << 58, len(s) // 9).astype(np.uint64)))) for s in sets]
    pairs = [(np.unique(x), np.unique(y)) for x in sets for y in sets]
    marks = [pa.array([similarity._marks(p[k]) for p in pairs], pa.binary()) for k in (0, 1)]
    differing = similarity.differing_bits(*marks)
    true = [len(np.setxor1d(x, y)) for x, y in pairs]
    assert all(d <= t for d, t in zip(differing, true))
    for size in (40, 700, 5000, 40_000):  # unrelated sets of one size are told apart
        x, y = (pa.array([similarity._marks(rng.integers(0, 1 << 58, size).astype(np.uint64))], pa.binary()) for _ in "xy")
        assert 180 * similarity.differing_bits(x, y)[0] > 20 * 2 * size


def test_contamination_equals_brute_force(spark, docs, rows, folder):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, " ".join(split.findall(rows[0][1])[5:30])), (2, "one"), (3, None), (10, "changed"), (10, "changed"), (11, "--")]
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = split.findall(lower(text))
        for i in range(max(1, len(words) - 12)) if words else ():
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    judged = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), folder)
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in judged.collect()}
    for doc_id, text, *_ in rows:
        words, hit, held = split.findall(lower(text)), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    held |= owners
        assert found[doc_id] == (len(words), len(hit), sorted(held))


def test_url_verdicts(spark, folder):
    pages = spark.createDataFrame([
        (1, "http://A.Example.org/es/x?q"), (2, "http://good.net/a"), (3, "http://sub.bad.net/a"), (4, None), (5, "no scheme"),
        (6, "http://notbad.net"), (7, "http://x.com/de/#a"), (8, "http://org"), (9, "http://a.org/x")], "page_id long, url string")
    files = urls.write_digests(spark.createDataFrame([("bad.net",), ("bad.net",), (None,)], "entry string"), folder)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, files).collect()}
    assert found == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("good.net", "/a", None, "allow"),
        3: ("sub.bad.net", "/a", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("notbad.net", "", None, "allow"), 7: ("x.com", "/de/", "com/de/", "block"), 8: ("org", "", None, "allow"),
        9: ("a.org", "/x", "org/", "allow")}


def test_quotations_rebuild_conversations(spark, folder):
    # made-up messages: 2 answers 1, 3 answers 2 with a nested quotation, 5 quotes a text that nobody wrote
    messages = spark.createDataFrame([
        (1, "First  question"), (2, "> first question\nAn answer"), (3, "> > First question\n> An answer\nThanks"),
        (4, None), (5, "> unknown\nHello"), (None, "lost")], "message_id long, text string")
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.reply) for r in quotations.link_quotes(messages, folder).collect()}
    assert found == {1: (1, 0, None, "First  question"), 2: (1, 1, 1, "An answer"), 3: (1, 2, 2, "Thanks"), 4: (4, 0, None, ""),
                     5: (5, 0, None, "Hello")}


def test_quotations_of_common_texts(spark, folder):
    # made-up messages: conversations that open alike, and two that differ only in what they quote at the third level
    texts = {1: "Hello", 2: "> Hello\nHello", 3: "Hello", 4: "> Hello\nYes?", 5: "> > Hello\n> Yes?\nA question",
             11: "One", 12: "Two", 13: "> One\nGood", 14: "> Two\nGood", 15: "> > One\n> Good\nWhy", 16: "> > Two\n> Good\nWhy",
             17: "> > > Two\n> > Good\n> Why\nSo", 18: "> > > One\n> > Good\n> Why\nSo"}
    messages = spark.createDataFrame(list(texts.items()), "message_id long, text string")
    found = {r.message_id: r.parent_id for r in quotations.link_quotes(messages, folder).collect()}
    assert found == {1: None, 2: 1, 3: None, 4: 3, 5: 4, 11: None, 12: None, 13: 11, 14: 12, 15: 13, 16: 14, 17: 16, 18: 15}


def test_quotations_of_some_paragraphs(spark, folder):
    # made-up messages: 3 quotes the end of 1, 4 answers 2 between its paragraphs, 6 quotes two of 2 and one of 1, 7 a greeting and one of 1
    texts = {1: "Hi all\n\nThe build\nis slow\n\nAny ideas?", 2: "Hi all\n\nLunch at one\n\nWho comes?\n\nBring a friend",
             3: "> Any ideas?\nUse a cache", 4: "> Lunch at one\nFine\n> Who comes?\nI do", 5: "Hi all\n\nNews",
             6: "> Any ideas?\nNo\n> Lunch at one\n>\n> Bring a friend\nYes", 7: "> Hi all\n>\n> The build is slow\nIt is",
             8: "> Fine\nGood"}
    messages = spark.createDataFrame(list(texts.items()), "message_id long, text string")
    found = {r.message_id: r.parent_id for r in quotations.link_quotes(messages, folder).collect()}
    assert found == {1: None, 2: None, 3: 1, 4: 2, 5: None, 6: 2, 7: 1, 8: 4}


def test_quality_scores_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = classifier.run_quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored) > 0
