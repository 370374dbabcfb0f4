"""Whitening, hard negatives and SentencePiece ids against brute-force versions, on rows invented for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyrorisk.llm import hard_negatives, sentence_pieces, vector_search, whitening
from pyrorisk.llm.encoding import token_file

VECTORS = "vec_id bigint, label int, vector array<bigint>"


def whitened(table, components):
    fitted = whitening.fit_whitening(table)
    white = whitening.whiten(table, fitted, components)
    return fitted, white.collect(), whitening.identity_error(white, fitted, components)


def test_whitened_vectors_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(0, 20, (400, 7)) @ rng.normal(0, 1, (7, 7))).astype(int) + 1_000_000
    rows = [(i, 0, v.tolist()) for i, v in enumerate(x)]
    extra = [(900, 0, None), (901, 0, [1, 2]), (902, None, [])]
    fitted, found, error = whitened(spark.createDataFrame(rows + extra, VECTORS).repartition(5), 5)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert np.allclose(fitted.variances, values[::-1], rtol=1e-10) and fitted.n == len(x) and error < 1e-9
    assert np.isclose(fitted.total_variance, values.sum())
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :5]
    got = np.array([r.vector for r in sorted(found, key=lambda r: r.vec_id)])
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-8)
    assert [r.deviation for r in sorted(found, key=lambda r: r.vec_id)] == [
        sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for v in x]


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, 0, [5, i, 2 * i]) for i in (1, 2, 3, 3)]
    fitted, found, error = whitened(spark.createDataFrame(rows, VECTORS), 3)
    assert fitted.components.shape == (1, 3) and {len(r.vector) for r in found} == {1} and len(found) == 4 and error < 1e-9
    fitted, found, _ = whitened(spark.createDataFrame([(1, 0, [5, 6])], VECTORS), 3)
    assert [(r.vec_id, r.deviation, r.vector) for r in found] == [(1, 0, [])]
    assert whitening.fit_whitening(spark.createDataFrame([(1, 0, None)], VECTORS)) is None


@pytest.mark.parametrize("leaf", [4, 128])
def test_hard_negatives_match_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf)
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    rng = np.random.default_rng(2)
    # Small whole numbers give many ties; label 0 holds a third of the rows.
    rows = [(i, int(rng.choice([0, 0, 1, 2, 3])), rng.integers(-3, 5, 6).tolist()) for i in range(500)]
    expected = []
    for a, label, vector in rows[::20]:
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            expected += [(a, p, rank, i, -score, s) for rank, (i, s) in enumerate(fits, 1)]
    odd = [(3, 3, None), (None, 1, [1] * 6), (600, None, [1] * 6), (601, 1, [1, 1]), rows[40], rows[7]]
    table = spark.createDataFrame(rows + odd, VECTORS)
    found = hard_negatives.hard_negatives(table, "vec_id % 20 = 0 and vec_id < 500")
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert hard_negatives.hard_negatives(table.limit(0), "true").count() == 0


def test_anchors_and_vectors_reach_the_search_row_by_row(spark, monkeypatch):
    sizes = []

    def recorded(rows, anchors):
        cells = vector_search.dealt(rows, anchors)
        sizes.append(cells.agg(F.max(F.size("vector")), F.count("*"), F.count("wanted")).first())
        return cells

    monkeypatch.setattr(hard_negatives, "dealt", recorded)
    table = spark.createDataFrame([(i, i % 3, [i % 7 + 1, i % 5 + 1]) for i in range(300)], VECTORS)
    assert hard_negatives.hard_negatives(table, "vec_id % 100 = 0").count() > 0
    # Neither search copies the vectors for each of its anchors.
    assert [tuple(s) for s in sizes] == [(2, 303, 3)] * 2


@pytest.fixture(scope="module")
def pieces():
    return token_file("piece_bpe_32k.model")


def test_piece_ids_equal_those_of_the_library(spark, pieces):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=pieces)
    rng = np.random.default_rng(3)
    letters = list("ab thein er▁ \n\t\x00<0x0A>éñ梦日本語́😀1290aaasss   ")
    texts = ["".join(rng.choice(letters, rng.integers(0, 60))) for _ in range(3000)]
    texts += ["", None, " ", "▁▁x", "a" * 5000, "<s></s><unk>", "".join(rng.choice(list("abcdefgh"), 20_000))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = sentence_pieces.decode_documents(sentence_pieces.encode_documents(table, pieces), pieces).orderBy("doc_id").collect()
    expected = [library.encode(t or "") for t in texts]
    assert [list(r.ids) for r in found] == expected and [r.decoded for r in found] == library.decode(expected)
    assert sentence_pieces.encode_documents(table.limit(0), pieces).count() == 0


def test_any_ids_decode_as_in_the_library(pieces):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=pieces)
    model, rng = sentence_pieces.PieceModel(pieces), np.random.default_rng(4)
    # Special ids, lone and broken UTF-8 bytes, spaces and common pieces.
    some = [0, 1, 2, 13, 198, 199, 229, 230, 233, 259, 260, 500, 28705, 28708]
    for ids in (rng.choice(some, rng.integers(0, 7)) for _ in range(3000)):
        assert sentence_pieces.decode_ids(ids, model) == library.decode(ids.tolist())
