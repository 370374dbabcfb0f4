"""Corpus operators against brute-force versions, on small texts invented for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from pyrorisk.llm import (byte_bpe, encoding, language_model, license_scan, near_duplicates, packing, quality_rules, queries, repeated_text,
                          token_files, token_rollup, vector_search)

WORDS = "fire smoke river stone cloud ember ridge valley storm ash pine ÉTÉ naïve über light".split()


def invented(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: null, empty, blank, short, copies, near copies, repeated rows, a long run of one letter."""
    a, b, shared = invented(1, 300), invented(2, 200), invented(3, 120)
    texts = [a, a, a + " more words here", b, b.upper(), None, "", " \n\t", "one two", "ONE two", "a" * 3000,
             invented(4, 40) + " " + shared, shared + " " + invented(5, 50), "é" * 450 + "x", "é" * 450 + "y", invented(6, 5000)]
    return [(i + 1, text, "en", f"s{i % 2}") for i, text in enumerate(texts)] + [(4, b, "en", "s1"), (None, a, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")


@pytest.fixture(scope="module")
def none(spark, docs):
    return spark.createDataFrame([], docs.schema)


def same_rows(found, expected) -> None:
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


@pytest.mark.parametrize("max_group", [8192, 1])
def test_repeated_text_is_removed_wherever_it_stands(docs, rows, monkeypatch, max_group):
    monkeypatch.setattr(repeated_text, "MAX_GROUP", max_group)
    width, seen = repeated_text.WIDTH, Counter()
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    for _, data in texts:
        seen.update(data[i:i + width] for i in range(len(data) - width + 1))
    expected = []
    for doc_id, data in texts:
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - width + 1):
            if seen[data[i:i + width]] > 1:
                gone[i:i + width] = True
        expected.append((doc_id, int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                         bytes(byte for byte, out in zip(data, gone) if not out)))
    found = repeated_text.remove_repeats(docs).collect()
    same_rows([(r.doc_id, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found], expected)


@pytest.mark.parametrize("max_group", [8192, 1])
def test_repeated_words_are_removed_however_short(spark, rows, monkeypatch, max_group):
    monkeypatch.setattr(repeated_text, "MAX_GROUP", max_group)
    rng = np.random.default_rng(8)
    # Made-up passages of two-letter words: 51 words have 152 bytes.
    long, short = (" ".join(f"{a}{b}" for a, b in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (n, 2))) for n in (51, 50))
    texts = [row[1] for row in rows] + [f"{invented(20 + i, 30)} from{i} {p} to{i} {invented(30 + i, 30)}" for i, p in enumerate(
        (long, long.replace(" ", " \n"), short, short))]
    words, seen = [re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()) for text in texts], Counter()
    for w in words:
        seen.update(tuple(w[i:i + 51]) for i in range(len(w) - 50))
    expected = []
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 50) if seen[tuple(w[j:j + 51])] > 1 for k in range(j, j + 51)}
        expected.append((i, len([k for k in gone if k - 1 not in gone]), [x for k, x in enumerate(w) if k not in gone]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = repeated_text.remove_repeats(table, 51).collect()
    same_rows([(r.doc_id, r.n_spans, bytes(r.kept_bytes).split()) for r in found], expected)
    assert len(expected[-4][2]) == len(expected[-3][2]) == 62 and len(expected[-1][2]) == 112


def test_colliding_hashes_are_resolved_by_bytes():
    near, far = repeated_text.Suffixes([b"x" * 300, b"x" * 250 + b"y"]), repeated_text.Suffixes([b"a" * 200, b"a" * 160])
    assert repeated_text._longest_by_bytes(near, far, 0, np.array([0, 1])) == 250


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    same_rows([(r.doc_id, r.n_shingles, r.component_id) for r in found], [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)])
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_joining_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    base = [rng.choice(10**6, 40, replace=False) for _ in range(6)]
    sets = [np.sort(np.append(b[:40 - k], rng.integers(10**6, 10**9, k))).astype(np.uint64) for b in base for k in (0, 2, 4, 6, 9, 20)]

    def groups(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == one) for one in root}

    pairs = [(i, j) for i in range(len(sets)) for j in range(i)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= near_duplicates.MIN_PERCENT * len(np.union1d(sets[i], sets[j]))]
    own = np.arange(len(sets))
    links = near_duplicates.joining_links(sets, own, np.zeros(len(sets)))
    assert groups(links) == groups(pairs) and len(links) == len(sets) - len(groups(pairs)) < len(pairs)
    across = near_duplicates.joining_links(sets, own, own % 2)
    assert groups(across) == groups([(a, b) for a, b in pairs if (a + b) % 2])


def test_large_groups_of_loose_copies_are_linked_without_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    rng, words = np.random.default_rng(9), [f"w{i}" for i in range(200)]
    texts = []
    for k in range(120):
        # Neighbours in the row of copies are alike, distant ones are not.
        copy = [f"{w}-{(k + i * 7) // 200}" for i, w in enumerate(words)]
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    order = rng.permutation(len(texts)).tolist()
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, texts[i]) for i in order], "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_sketch_agreement_estimates_similarity():
    members = np.random.default_rng(0).integers(0, 2**63, 400).astype(np.uint64)
    agree = (np.subtract(*near_duplicates.sketch([np.sort(members[:320]), np.sort(members[80:])]).astype(int)) == 0).mean()
    assert abs(agree - 240 / 400) < 0.16


def test_language_model_beats_unigrams_on_held_out_text(spark):
    rng = np.random.default_rng(7)
    # Every word allows two followers, so context helps.
    follow = {w: list(rng.choice(WORDS, 2)) for w in WORDS}
    made_up = []
    for i in range(300):
        words = [str(rng.choice(WORDS))]
        for _ in range(60):
            words.append(str(rng.choice(follow[words[-1]])))
        made_up.append((i, " ".join(words)))
    scores = language_model.score_documents(spark.createDataFrame([*made_up, (1000, None), (None, "unseen")], "doc_id bigint, text string")).collect()
    assert len(scores) == 302
    held_out = [r for r in scores if r.held_out]
    assert held_out and sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    assert {r.n_tokens for r in scores if r.doc_id == 1000} == {1}


def test_language_model_learns_what_follows_rare_words(spark):
    rng = np.random.default_rng(7)
    # Made-up words, all equally common, each with one follower.
    follow = rng.permutation(500)
    made_up = []
    for i in range(300):
        words = [int(rng.integers(500))]
        for _ in range(60):
            words.append(int(follow[words[-1]]))
        made_up.append((i, " ".join(f"w{w}" for w in words)))
    scores = language_model.score_documents(spark.createDataFrame(made_up, "doc_id bigint, text string")).filter("held_out").collect()
    assert scores and sum(r.score for r in scores) > 0.2 * sum(r.base_score for r in scores)


def test_packing_places_every_token_once():
    lengths = [1, 2048, 5000, 7, 900, 900, 900, 1] + [3] * 50
    bins = packing.pack_lengths(lengths)
    places = Counter((i, at) for pieces in bins for i, start, n in pieces for at in range(start, start + n))
    assert places == Counter((i, at) for i, n in enumerate(lengths) for at in range(n))
    sizes = [sum(n for _, _, n in pieces) for pieces in bins]
    assert all(s & (s - 1) == 0 and s <= 2048 for s in sizes) and sizes.count(2048) == sum(lengths) // 2048


def test_byte_bpe_equals_the_reference_library_and_decodes(docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    path = encoding.token_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    same_rows([(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found],
              [(r[0], library.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows])


def test_both_library_encoders_give_equal_ids(rows):
    texts = [row[1] for row in rows] + ["a  b\u00a0 c\n\n d", "it's 12\u00bd <|endoftext|>", "x" + " " * 1_500_000 + "y"]
    column = pa.array(texts, pa.string())
    compiled, general = (byte_bpe.text_encoder(encoding.token_file(f"byte_bpe_50k.{kind}")) for kind in ("tiktoken", "json"))
    assert list(compiled.encode_column(column)) == list(general.encode_column(column))


def test_word_ids_equal_those_of_the_library(rows):
    tokenizers = pytest.importorskip("tokenizers")
    path, rng = encoding.token_file("word_bpe_49k.json"), np.random.default_rng(5)
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    odd = ["".join(rng.choice(list("ab'sSTdv0 1.,\n\t<|>^\\\x00\x01\x1f\u00e9\u212a"), 60)) for _ in range(2000)]
    texts = [row[1] or "" for row in rows] + odd + ["a<|endoftext|>b</w> c", " \u0301e\u0301 X"]
    found = encoding.library_encoder(path).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_read_back_in_order(spark, docs, rows, tmp_path):
    path = encoding.token_file("word_bpe_49k.json")
    token_files.write_token_files(docs, f"file://{tmp_path}/tokens", path, end_id=2, id_type="<u2")
    found = sorted(token_files.read_token_files(spark, f"file://{tmp_path}/tokens").collect(), key=lambda r: r.start)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert all(np.frombuffer(r.ids, "<u4")[-1] == 2 for r in found)


def test_token_ledger_commits_are_idempotent(spark, tmp_path):
    ledger = token_rollup.TokenLedger(spark, f"file://{tmp_path}/ledger")
    first = spark.createDataFrame([(1, "t", "a", "en", 5), (2, "t", "a", "en", 7), (2, "t", "a", "en", 7),
                                   (None, "t", "b", "en", 3), (None, "t", "b", "en", 3)], token_rollup.ENTRY_SCHEMA)
    second = spark.createDataFrame([(1, "t", "b", "en", 6), (2, "t", None, None, None)], token_rollup.ENTRY_SCHEMA)
    for batch_id, changes in ((0, first), (1, second), (1, second)):
        ledger.commit(batch_id, changes)
    assert [tuple(r) for r in ledger.totals().collect()] == [("b", "en", "t", 3, 12)]


def test_token_totals_after_masking_and_deletion(spark, tmp_path):
    # Made-up documents and addresses.
    texts = {1: "write to ana@example.org or to b.c@mail.example.org now", 2: "no address @ all", 3: "gone", 4: None}
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in texts.items()], "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"file://{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, 1), (2, 0)], "doc_id bigint, toxic int").write.parquet(f"file://{tmp_path}/labels.parquet")
    kept = ["write to [email] or to [email] now", texts[2], ""]
    encoder = tokenizers.Tokenizer.from_file(encoding.token_file("byte_bpe_50k.json"))
    n = sum(len(encoder.encode(t, add_special_tokens=False).ids) for t in kept)
    assert [tuple(r) for r in queries.token_totals(spark, f"file://{tmp_path}").collect()] == [("web", "en", "byte_bpe_50k", 3, n)]


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (700, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)], "vec_id bigint, vector array<bigint>")
    # Repeated rows are one candidate and one query.
    table = table.union(table.filter("vec_id < 60")).union(table.filter("vec_id = 50"))
    found = vector_search.top_inner_products(table, table.filter("vec_id % 50 = 0"), 5).collect()
    expected = []
    for q in range(0, 700, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    same_rows(map(tuple, found), expected)


def test_vectors_reach_their_queries_one_by_one_in_bounded_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SLOT_ROWS", 100)
    monkeypatch.setattr(vector_search, "GROUP_VALUES", 60)
    table = spark.createDataFrame([(i, [i] * (2 + i % 2)) for i in range(600)], "vec_id bigint, vector array<bigint>")
    cells = vector_search.dealt(table, table.filter("vec_id < 40")).toArrow()
    for batch_rows in (7, 10_000):
        met = []
        for asked, shard in vector_search.meetings(iter(cells.to_batches(batch_rows)), 30):
            # A task holds some of the queries and a shard, however many rows there are.
            assert 0 < shard.num_rows <= 30 and 0 < asked.num_rows < 40
            met += [(q, v) for q in asked["vec_id"].to_pylist() for v in vector_search.matrix(shard)[:, 0].astype(int).tolist()]
        assert sorted(met) == [(q, v) for q in range(40) for v in range(q % 2, 600, 2)]


def test_license_phrases_and_altered_notices(spark):
    texts = ["CC-BY here, cc by there", "Released under the very MIT license.", "All rights reserved; all rights are reserved", None]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [
        (2, 0, 3, "cc-by"), (0, None, None, ""), (1, 0, 0, "reserved"), (0, None, None, "")]


def test_quality_rules_count_and_reject_repeats(docs, spark):
    text = "a b c d e a b c d e x y z # $\nline\nline\n"
    table = spark.createDataFrame([(1, text, "en", "s")], docs.schema)
    row = quality_rules.judge_documents(quality_rules.measure_documents(table)).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.kept) == (17, 2, 1, 10, False)


def test_symbols_are_judged_by_what_is_usual_in_the_source(spark):
    # Made-up texts: few menus stand among the prose, while every fifth of the tables has as many bars.
    def text(i: int, bars: int) -> str:
        return " ".join(f"{i:03}{k:02}" + " |" * (k < bars) for k in range(40))

    prose = [(i, text(i, 12 if i % 20 == 0 else 0), "en", "prose") for i in range(300)]
    tables = [(i, text(i, 12 if i % 5 == 0 else 0), "en", "tables") for i in range(300, 600)]
    single = [(600, "a few short words & no more than ten of them", "en", "prose")]
    table = spark.createDataFrame(prose + tables + single, "doc_id bigint, text string, lang string, source string")
    found = quality_rules.judge_documents(quality_rules.measure_documents(table)).filter("not kept").collect()
    assert sorted(r.doc_id for r in found) == list(range(0, 300, 20))


def test_empty_tables_give_empty_results(none):
    assert repeated_text.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert language_model.score_documents(none).count() == 0
    assert packing.pack_documents(none, encoding.token_file("byte_bpe_50k.json"), 1).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert quality_rules.judge_documents(quality_rules.measure_documents(none)).count() == 0
