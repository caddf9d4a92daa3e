"""The corpus operators against brute-force versions, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tidepool.llm import exact, lengths, line_refs, merges, overlap, packing, quality, repeats, sentences, token_files
from tidepool.llm.tokens import Encoder, tokenizer_file
from tokenizers import Tokenizer

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, row_key STRING, counts INT"
WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kauri larch maple nutmeg oak pine".split()


def _prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + ("." if i % 7 == 0 else "") for i in rng.integers(0, len(WORDS), n))


PASSAGE = _prose(99, 60)
TEXTS = [
    (1, _prose(1, 120)), (2, _prose(1, 120).replace(" ", "  ")), (3, _prose(1, 118) + " new ending"), (4, None), (5, ""),
    (6, "Zürich"), (7, f"{_prose(2, 40)}\n{PASSAGE}\n{_prose(3, 40)}"), (8, f"{_prose(4, 50)} é\n{PASSAGE}"), (8, f"{_prose(4, 50)} é\n{PASSAGE}"),
    (None, "one shared line of text\nown words here"), (9, "One shared line of text \nother words"), (10, "x" * 3000), (11, " \t\n"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, 7, "kept", 5) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_exact_groups(docs):
    groups = defaultdict(list)
    for i, t in TEXTS:
        groups[re.sub(r"[ \t\n\x0b\f\r]+", " ", t or "")].append(i)
    got = exact.exact_groups(docs).collect()
    for r in got:
        ids = next(v for k, v in groups.items() if _sha(k) == r.text_sha256)
        assert (r.keep_id, r.group_size) == (min((i for i in ids if i is not None), default=None), len(ids))
    assert len(got) == len(TEXTS) and sum(r.kept for r in got) == len(groups)
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_full_tries_hand_on_partial_results():
    texts = [b"abc", b"abd", b"abc", b"", b"ab"] * 5
    trie = exact.Trie()
    for i, t in enumerate(texts):
        trie.insert(t, [i, 1, 1])
    assert {t: o for t, o in trie.terminals()} == {b"abc": [0, 1, 10], b"abd": [1, 1, 5], b"": [3, 1, 5], b"ab": [4, 1, 5]}


def test_spilled_subtrees_lose_nothing():
    rng = np.random.default_rng(5)
    texts = [bytes(rng.integers(97, 100, rng.integers(0, 9))) * (1 + i % 3) for i in range(3000)]
    batch = pa.record_batch([pa.array(texts, pa.binary()), pa.array(range(3000)), pa.array([1] * 3000), pa.array([1] * 3000)], names=["body", "a", "b", "c"])
    found, parts = {}, 0
    for text, owner in exact._grow(iter([batch]), 40 * exact.NODE_BYTES):
        found[text] = exact.merge_owner(found.get(text), owner)
        parts += 1
    assert found == {t: [texts.index(t), 1, texts.count(t)] for t in set(texts)} and parts > len(found)


def test_a_trie_cuts_its_largest_subtrees():
    trie = exact.Trie()
    for i, text in enumerate([b"x" * 9000 + b"1", b"x" * 9000 + b"2", b"small", b"smile"]):
        trie.insert(text, [i, 1, 1])
    before = trie.size
    assert {t[:1] for t, _ in trie.spill(9002 + 3 * exact.NODE_BYTES)} == {b"x"} and before - trie.size > 9000
    assert {t for t, _ in trie.terminals()} == {b"small", b"smile"}


def test_repeats_match_brute_force(docs):
    count = defaultdict(int)
    bodies = [(i, (t or "").encode()) for i, t in TEXTS]
    for _, b in bodies:
        for p in range(len(b) - repeats.LENGTH + 1):
            count[b[p:p + repeats.LENGTH]] += 1
    expected = []
    for i, b in bodies:
        gone = np.zeros(len(b) + 1, int)
        for p in range(len(b) - repeats.LENGTH + 1):
            if count[b[p:p + repeats.LENGTH]] > 1:
                gone[p:p + repeats.LENGTH] = 1
        kept = bytes(c for c, g in zip(b, gone) if not g)
        expected.append((i, len(b), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), _sha(kept)))
    assert _rows(repeats.repeat_report(docs)) == sorted(expected, key=str)


def test_repeated_passages_stay_where_they_stand_first(spark, docs):
    a, b, c = _prose(21, 60), _prose(22, 60), _prose(23, 60)
    # the parts of 20 stand in others, of which 22 comes before 23
    more = [(20, f"{a} {b}"), (21, f"{a} own {c}"), (22, f"{c} {b}"), (23, f"new {c} {b} end"), (24, f"{a} {a} {a}")]
    table = docs.unionByName(spark.createDataFrame([(i, t, "en", None, 7, "kept", 5) for i, t in more], SCHEMA))
    first, expected = {}, []
    for i, t in sorted({r for r in TEXTS + more}, key=lambda r: (r[0] is None, r[0])):
        body = (t or "").encode()
        gone = np.zeros(len(body), bool)
        for p in range(len(body) - repeats.LENGTH + 1):
            where, at = first.setdefault(body[p:p + repeats.LENGTH], (i, p))
            if (where, at) != (i, p):
                gone[max(p, at + repeats.LENGTH) if where == i else p:p + repeats.LENGTH] = True
        kept = bytes(x for x, g in zip(body, gone) if not g).decode()
        if kept.strip() or not gone.any():
            expected.append((i, t if t is None else kept))
    left = repeats.drop_repeats(table)
    assert left.columns == docs.columns
    assert _rows(left.select("doc_id", "text")) == sorted(expected, key=str)
    assert dict(expected)[20] == f"{a} {b}" and dict(expected)[10] == "x" * repeats.LENGTH


def test_all_occurrences_of_a_repeat_are_in_one_group():
    found = repeats.region_repeats([b"xabcdef", b"yabcdeg", b"zabcdeh"], length=4)
    groups = defaultdict(set)
    for region, own in enumerate(found):
        for name, at, length in own:
            groups[name].add((region, at, length))
    assert {(0, 1, 5), (1, 1, 5), (2, 1, 5)} in groups.values()


def test_overlap_matches_brute_force(docs):
    sets = []
    for _, t in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, s in enumerate(sets):
            for b, t in enumerate(sets):
                if s and 100 * len(s & t) >= 75 * len(s | t):
                    label[a] = label[b] = min(label[a], label[b])
    expected = [(i, len(s), min((TEXTS[k][0] for k in range(len(TEXTS)) if label[k] == label[n] and TEXTS[k][0] is not None), default=None))
                for n, ((i, _), s) in enumerate(zip(TEXTS, sets))]
    assert _rows(overlap.overlap_groups(docs)) == sorted(expected, key=str)
    kept = overlap.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 4, 5, 6, 7, 8, 9, 10, 11]


def test_large_families_are_compared_in_bounded_blocks(spark, monkeypatch):
    rng = np.random.default_rng(8)
    page, other = list(range(800)), list(range(2000, 2180))

    def own(n: int) -> list[int]:
        return rng.integers(10_000, 1 << 60, n).tolist()

    pages = [page + own(200) for _ in range(150)]  # one template, too much text of their own
    pairs = [p + own(20) for p in (page + own(200) for _ in range(20)) for _ in range(2)]
    near = [page + other + own(k) for k in range(30)]
    between = [page + other[:90] + own(145) for _ in range(10)]
    sizes, searched = [], overlap._searched

    def counted(rows):
        sizes.extend(r["count"] for r in rows.groupBy("family", "block").count().collect())
        return searched(rows)

    monkeypatch.setattr(overlap, "BLOCK_SETS", 16)
    monkeypatch.setattr(overlap, "_searched", counted)
    for sets in (pages, pages + pairs + near + between):
        sizes.clear()
        links = overlap.set_links(spark.createDataFrame(list(enumerate(sets)), "node BIGINT, hashes ARRAY<BIGINT>")).collect()
        label, expected = list(range(len(sets))), list(range(len(sets)))
        as_sets = [set(s) for s in sets]
        similar = [(a, b) for a, s in enumerate(as_sets) for b, t in enumerate(as_sets[:a]) if 100 * len(s & t) >= 75 * len(s | t)]
        for found, pairs_of in ((label, [(r.a, r.b) for r in links]), (expected, similar)):
            for _ in sets:
                for a, b in pairs_of:
                    found[a] = found[b] = min(found[a], found[b])
        assert label == expected and max(sizes, default=0) <= 4 * 16
    assert len(set(expected)) < len(sets) - 40


def test_divide_skip_finds_all_members():
    rng = np.random.default_rng(5)
    lists = [sorted(rng.choice(200, n, replace=False).tolist()) for n in (3, 10, 40, 80, 150, 190, 5, 60)]
    for need in range(1, 9):
        expected = {(m, c) for m in range(200) if (c := sum(m in one for one in lists)) >= need}
        assert set(overlap.divide_skip(lists, need)) == expected


def test_large_families_are_searched_quickly():
    rng = np.random.default_rng(3)
    page = rng.integers(0, 1 << 60, 360)
    sets = [np.concatenate([rng.choice(page, 320, replace=False), rng.integers(0, 1 << 60, 36)]) for _ in range(600)]
    sets[7] = np.append(sets[500][:-5], 1)
    started = time.process_time()
    assert [set(pair) for pair in overlap.linked_pairs(sets, list(range(600)), 0)] == [{7, 500}]
    assert time.process_time() - started < 15  # a minute if lists are merged number by number


def test_quality_thresholds_follow_language_and_source(spark):
    rows = [(i, _prose(i, 80), "en", f"s{i % 2}", 0, "", 0) for i in range(600)]
    # made-up junk: symbols after every word
    rows += [(1000, " ".join(f"{w}###" for w in _prose(7, 80).split()), "en", "s0", 0, "", 0), (1001, "too short", "en", None, 0, "", 0),
             (1002, None, None, None, 0, "", 0), (1003, "the same five words again " * 20, "en", "s1", 0, "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.quality_report(table).collect()}
    assert [got.pop(i) for i in (1000, 1001, 1002, 1003)] == [(False, False), (True, False), (True, False), (True, False)]
    assert set(got.values()) == {(False, True)}
    kept = quality.keep_usual(table)
    assert kept.columns == table.columns and kept.count() == 600


def test_line_report_matches_brute_force(spark, docs):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line))

    holders = defaultdict(set)
    for i, t in TEXTS:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    expected = []
    for i, t in TEXTS:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or i == min(h for h in holders[key(x)] if h is not None)]
        expected.append((i, len(lines), len(lines) - len(kept), _sha("\n".join(kept))))
    lines = line_refs.keyed_lines(docs)
    for loads in (1, 3):
        state = line_refs.add_in_loads(line_refs.empty_state(spark), lines, loads)
        assert _rows(line_refs.line_report(docs, lines, state)) == sorted(expected, key=str)


def test_line_state_is_reversible(spark, docs):
    lines = line_refs.keyed_lines(docs)
    one = line_refs.add_documents(line_refs.empty_state(spark), lines.filter("doc_id <= 8"))
    both = line_refs.add_documents(one, lines)
    assert _rows(both.refs) == _rows(lines.select("key", "doc_id").distinct())
    assert {r.doc_id: r.n_dropped for r in line_refs.line_report(docs, lines, both).collect() if r.n_dropped} == {None: 1, 8: 1}
    back = line_refs.remove_documents(both, spark.createDataFrame([(7,)], "doc_id BIGINT"))
    assert {r.doc_id for r in line_refs.line_report(docs, lines, back).collect() if r.n_dropped} == {None}


def test_cuckoo_filters_grow_and_forget():
    keys = [hashlib.blake2b(b"%d" % i, digest_size=16).digest() for i in range(6000)]
    chain = line_refs.FilterChain([])
    for k in keys:
        chain.insert(k)
    assert len(chain.filters) > 1 and all(k in chain for k in keys)
    for k in keys[:3000]:
        chain.delete(k)
    assert all(k in chain for k in keys[3000:]) and sum(k in chain for k in keys[:3000]) < 30


def test_keys_with_equal_fingerprints_are_forgotten_one_by_one(spark):
    keys = spark.createDataFrame([(b"sameside%08d" % i,) for i in range(3000)], "key BINARY")  # no filter tells them apart
    twins = keys.groupBy(line_refs._shard()).agg(F.min("key").alias("a"), F.max("key").alias("b")).filter("a < b").first()
    one, two = (spark.createDataFrame([(bytes(k), doc)], "key BINARY, doc_id BIGINT") for k, doc in ((twins.a, 1), (twins.b, 2)))
    state = line_refs.add_documents(line_refs.add_documents(line_refs.empty_state(spark), one), two)
    state = line_refs.remove_documents(state, spark.createDataFrame([(2,)], "doc_id BIGINT"))
    assert _rows(line_refs.add_documents(state, one).refs) == _rows(one)


def test_merges_round_trip():
    import tiktoken

    coder = merges.BytePairs(merges.rank_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=merges.PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    texts = [t or "" for _, t in TEXTS] + ["a  b \n c", "don't", "ΑΣ 日本語 x²", "ab" * 20_000, "aaaaaaaa", "", "aaaaaaaaaaaaaaa\n\n\nbab"]
    for text, own in zip(texts, coder.encode(texts)):
        ids = np.frombuffer(own, "<u4").tolist()
        assert ids == library.encode_ordinary(text) and coder.decode(ids) == text.encode()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_encode_as_the_whole_text(name):
    coder, library = Encoder(tokenizer_file(name)), Tokenizer.from_str(tokenizer_file(name))
    for text in [t or "" for _, t in TEXTS] + [" a  b \n c ", "don't <|endoftext|>", "end <|endoftext|> of", "<|EndOfText|><|startoftext|>x", "a <| b", "one.\nTwo\nthree*** four\n\nfive six\n", "a\t\nb \nc\n d", "dogs' x_y z_\n's", "ΑΣ İstanbul 日本語 x² ª"]:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_later_sentence_runs_go():
    assert sentences.without_runs("One a. Two b! Three c\nFour d. Five e.", [1]) == ("One a. Five e.", 5, 3)


def test_a_common_farewell_stays(spark):
    end = "Thank you for reading this. See you next week."  # made-up closing lines
    texts = [f"{_prose(61, 20)}. {end}", f"{_prose(62, 20)}. {end}", f"{_prose(63, 20)}. Bye. {end}", f"{_prose(64, 20)}. Bye. {end}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    assert {r.doc_id: r.n_removed for r in sentences.sentence_report(table).collect()} == {0: 0, 1: 0, 2: 0, 3: 3}


def test_sentences_stay_where_they_stand_first(docs):
    got = {r.doc_id: r.n_removed for r in sentences.sentence_report(docs).collect()}
    assert got[1] == got[7] == got[6] == 0 and got[3] > 0 and got[8] > 0
    assert got[2] == 0  # other white space within its sentences


def test_repeats_within_long_sentences_go(spark):
    def words(seed: int, n: int) -> str:
        return _prose(seed, n).replace(".", "")

    shared, mixed = words(31, 50), f"{words(32, 17)}. {words(33, 20)}. {words(34, 13)}"
    texts = [words(35, 12), words(35, 12), f"{words(36, 30)} {shared} {words(37, 9)}", f"{words(38, 7)} {shared} {words(39, 30)}",
             f"{words(40, 8)} {mixed} {words(41, 9)}", f"{words(42, 21)} {mixed} {words(43, 5)}", shared[:150], words(44, 300)]
    table = spark.createDataFrame([(i, t, "en", None, 7, "kept", 5) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in sentences.sentence_report(table).collect()}
    assert [got[i].n_removed > 0 for i in range(len(texts))] == [False, True, False, True, False, True, False, False]
    assert got[1].kept_sha256 == _sha("")
    assert sentences.without_runs(texts[3], [sentences._SPANS_FROM + 7]) == (" ".join(texts[3].split()[:7] + texts[3].split()[47:]), 1, 1)


def test_packing_is_whole_and_tight(docs):
    content = tokenizer_file("word_bpe_49k.json")
    packed = packing.pack(packing.token_pieces(docs, content, 64, with_ids=True), 64)
    rows = packed.collect()
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for own in by.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(by) <= -(-sum(r.length for r in rows) // 64) + 1
    assert sum(len(r.ids) for r in packing.packed_ids(packed).collect()) == 4 * sum(r.length for r in rows)


def test_token_files_give_back_every_document(docs):
    content = tokenizer_file("byte_bpe_50k.json")
    library, start, expected = Tokenizer.from_str(content), 0, []
    got = sorted(token_files.token_file_report(docs, content).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    for _, t in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [(r.start, r.n_tokens, r.ids_crc32) for r in got] == expected


def test_elias_fano_select():
    rng = np.random.default_rng(3)
    for bounds in (np.array([0]), np.array([0, 5]), np.concatenate([[0], np.cumsum(rng.integers(0, 900, 500))])):
        low, lows, highs, marks = token_files.elias_fano(bounds)
        assert [token_files.select(i, low, lows, highs, marks) for i in range(len(bounds))] == bounds.tolist()


def test_context_limits(spark):
    sizes = [3, 3, 10, 5000, 9000]
    histogram = spark.createDataFrame([(n, sizes.count(n)) for n in set(sizes)], "n_tokens BIGINT, n_docs BIGINT")
    for r in lengths.context_limits(histogram).collect():
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in sizes)
        assert r.docs_over == sum(n > r.context_limit for n in sizes) and r.lost_tokens == sum(sizes) - r.truncated_tokens


def test_other_columns_may_have_any_name(spark, docs):
    names = ("spans", "wanted", "gone", "runs", "first", "kept", "text_sha256", "key", "line", "limits", "block", "component")
    wide = docs.withColumns({name: F.lit("kept") for name in names})
    for report in (repeats.repeat_report, sentences.sentence_report, exact.exact_groups, overlap.overlap_groups, quality.quality_report):
        assert _rows(report(wide)) == _rows(report(docs))
    lines = line_refs.keyed_lines(wide)
    state = line_refs.add_documents(line_refs.empty_state(spark), lines)
    assert _rows(line_refs.line_report(wide, lines, state)) == _rows(line_refs.line_report(docs, line_refs.keyed_lines(docs), state))
    for step in (quality.keep_usual, exact.drop_exact_copies, overlap.drop_near_copies, repeats.drop_repeats):
        assert _rows(step(wide).select(docs.columns)) == _rows(step(docs)) and step(wide).columns == wide.columns


def test_empty_tables_give_empty_results(spark, none):
    content = tokenizer_file("byte_bpe_50k.json")
    lines = line_refs.keyed_lines(none)
    for df in (exact.exact_groups(none), repeats.drop_repeats(none), overlap.drop_near_copies(none), quality.keep_usual(none),
               sentences.sentence_report(none), packing.pack_documents(none, content), token_files.token_file_report(none, content),
               lengths.context_limits(lengths.length_histogram(none, content)), merges.round_trip(none, merges.rank_file("byte_bpe_50k.tiktoken")),
               line_refs.line_report(none, lines, line_refs.add_documents(line_refs.empty_state(spark), lines))):
        assert df.count() == 0
