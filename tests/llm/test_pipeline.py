"""The stages from raw documents to packed sequences, on texts invented for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

LETTERS = np.array(list("abcdefghijklmnopqrstuvwxyz"))
CLASHING = ["_words", "symbol_share_low", "_doc_id", "_spans", "_id", "_text", "_codes", "kept", "n_words", "n_bytes", "others", "a b"]


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(LETTERS, 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(99, 60)
    texts = [prose(i, 120) for i in range(30)]
    texts += [texts[0], texts[1] + " and more", f"{prose(40, 50)} {passage} {prose(41, 50)}", f"{prose(42, 50)} {passage} {prose(43, 50)}",
              f"one two {passage}", "too short", "same again " * 60, None, ""]
    table = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)],
                                  "doc_id bigint, text string, lang string, source string, n_chars int")
    return table.selectExpr("*", *[f"concat('{i}-', doc_id) as `{name}`" for i, name in enumerate(CLASHING)])


def test_each_stage_works_on_what_the_last_one_kept(spark, docs):
    quality, near, repeated, packing = (stage for _, stage in corpus_pipeline.STAGES)
    good = quality(spark, docs, "")
    assert {r.doc_id for r in good.select("doc_id").collect()} == set(range(35))
    single = near(spark, good, "")
    assert {r.doc_id for r in single.select("doc_id").collect()} == {*range(30), 32, 33, 34}
    cut = repeated(spark, single, "")
    assert good.columns == single.columns == cut.columns == docs.columns
    rows = {r.doc_id: r for r in cut.collect()}
    # The passage goes wherever it stands, and with it the document that had little else.
    assert set(rows) == {*range(30), 32, 33} and rows[32].text.split() == (prose(40, 50) + " " + prose(41, 50)).split()
    assert all(r.n_chars == len(r.text) and [r[c] for c in CLASHING] == [f"{i}-{r.doc_id}" for i in range(len(CLASHING))] for r in rows.values())
    packed = packing(spark, cut, "")
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(rows)


def test_a_short_document_without_repeats_stays(spark, docs):
    short = docs.filter("doc_id in (3, 35)")
    assert corpus_pipeline.cut_repeated_text(spark, short, "").count() == 2
