"""Fingerprints, mixing and the pipeline on small collections."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyforge.llm.fingerprints import fingerprint, fingerprints_with_edits, likeness
from tallyforge.llm.mixing import mixed, mixture, share_out


def test_edited_texts_and_their_fingerprints(make_documents, odd_rows):
    got = {r.id: r for r in fingerprints_with_edits(make_documents(odd_rows)).collect()}
    order = sorted(((i, t or "") for i, t, _ in odd_rows), reverse=True)
    prints = {}
    for (i, text), (j, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for t, p in ((text, got[i].fingerprint), (edited, got[i].edited_fingerprint)):
            assert prints.setdefault(t, p) == p and len(p) == 128
        assert got[i].near_next == 1 if text == after else 0 <= got[i].near_next <= 1
    assert len(got) == len(odd_rows)


def test_likeness_is_near_the_true_similarity(spark):
    rng = random.Random(1)
    rows, truth = [], []
    for share in (0, 0.3, 0.6, 0.9, 1) * 40:
        size = rng.choice([80, 200, 1000])
        one = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        other = one[: int(share * size)] + [f"w{rng.randrange(10**6)}" for _ in range(size - int(share * size))]
        sets = [{tuple(w[k : k + 5]) for k in range(size - 4)} for w in (one, other)]
        rows.append((len(rows), " ".join(one), " ".join(other)))
        truth.append(len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
    frame = spark.createDataFrame(rows, "k int, a string, b string")
    got = frame.select("k", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("j")).orderBy("k").collect()
    errors = [r.j - t for r, t in zip(got, truth)]
    assert abs(sum(errors)) / len(errors) < 0.02 and max(map(abs, errors)) < 0.25


def test_shares_follow_weights_up_to_the_limit():
    assert share_out({"a": 100, "b": 100}, {"a": 1, "b": 1}, 100) == {"a": 50, "b": 50}
    assert share_out({"a": 10, "b": 100, "c": 100}, {"a": 2, "b": 1, "c": 1}, 220) == {"a": 20, "b": 100, "c": 100}
    assert share_out({"a": 0, "b": 10}, {"a": 1, "b": 1}, 15) == {"a": 0, "b": 15}
    assert share_out({}, {}, 0) == {}


def test_mix_comes_near_its_targets(make_documents):
    rng = random.Random(2)
    rows = [(k, "w " * rng.randrange(1, 60), rng.choice([None, "a", "a", "a", "b", "c"])) for k in range(900)] + [(1000, None, "a"), (1001, "", "d")]
    documents = make_documents(rows)
    got = {r.id: r for r in mixed(documents).collect()}
    again = {r.id: r for r in mixed(documents.repartition(7)).collect()}
    assert got == again and len(got) == len(rows)
    sizes = {i: len((t or "").split()) for i, t, _ in rows}
    for source in (None, "a", "b", "c", "d"):
        own = [i for i, _, s in rows if s == source]
        assert {got[i].source_size for i in own} == {sum(sizes[i] for i in own)}
        assert all(got[i].size == sizes[i] and 0 <= got[i].copies <= 2 for i in own)
        assert abs(sum(got[i].copies * sizes[i] for i in own) - got[own[0]].target) <= 60
    assert sum(r.target for r in {r.source_size: r for r in got.values()}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    rows = mixture(documents)
    assert rows.columns == documents.columns and rows.count() == sum(r.copies for r in got.values())
    assert mixed(documents.limit(0)).collect() == []


def test_pipeline_keeps_clean_documents_once_and_without_private_data(spark, make_documents, tmp_path):
    rng = random.Random(12)
    text = lambda: " ".join(rng.choice(["harbour", "lantern", "meadow", "quiet", "river", "stone"]) + rng.choice("abcdefgh") for _ in range(90))
    clean = [text() for _ in range(40)]
    rows = [(k, t, "ab"[k % 2]) for k, t in enumerate(clean)] + [(100 + k, t + " end", "a") for k, t in enumerate(clean[:10])]
    # Made up for the test: an address that belongs to nobody.
    rows += [(200, text() + " nobody@example.com", "b"), (201, "## %% " * 60, "a"), (202, None, None), (203, "short", "b")]
    make_documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, single, redacted = kept
    assert set(good) == {*range(40), *range(100, 110), 200} and set(single) == {*range(40), 200}
    assert {i for i in single if single[i] != redacted[i]} == {200} and redacted[200].endswith(" [EMAIL]")
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} <= set(single) and all(r.n_tokens == len(r.token_ids) > 0 for r in tokens)


def test_mix_keeps_rows_that_share_an_id_or_have_none(make_documents):
    rows = [(1, "a b c", "s"), (1, "d", "s"), (1, "d", "s"), (None, "e f", "s"), (None, "g h i j", "t"), (2, "k", "t"), (3, None, "t"), (4, "", None)]
    documents = make_documents(rows)
    planned = mixed(documents, weights=(1,), budget_share=2.0).collect()
    got = Counter((r.doc_id, r.text) for r in mixture(documents, weights=(1,), budget_share=2.0).collect())
    # A budget of twice all words takes each text with words twice.
    assert got == Counter({(i, t): 2 * n for (i, t), n in Counter((i, t) for i, t, _ in rows if t).items()})
    assert sum(got.values()) == sum(r.copies for r in planned)
