"""Every stage of the corpus pipeline on made-up documents: what stays, and how odd rows fare."""

import base64
import random

import pytest

import corpus_pipeline

# ``kept`` and ``digest`` are extra columns that clash with names the operators use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, digest int"


def documents(spark, texts):
    return spark.createDataFrame(
        [(i, t, None, "a", None if t is None else len(t), "x", 1) for i, t in texts.items()], SCHEMA
    )


def words(seed, n=80):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=6)) for _ in range(n)]


def kept(stage, spark, texts, folder=""):
    docs = documents(spark, texts)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return {r.doc_id: r.text for r in out.collect()}


def test_toxic_documents_go_and_clean_ones_stay(spark, tmp_path):
    # Made-up insults in every fourth text; the last 80 texts have no label.
    texts = {i: " ".join(words(i, 30) + ["zonker", "brawlub", "zonker"] * (i % 4 == 0)) for i in range(400)}
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(320)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    odd = {1000: None, 1001: "", 1002: " \n"}
    found = kept(corpus_pipeline.drop_toxic, spark, texts | odd, str(tmp_path))
    assert found == {i: t for i, t in texts.items() if i % 4} | odd


def test_the_longest_of_equal_texts_stays(spark):
    texts = {1: "a b c", 2: "a  b\nc ", 3: "abc", 4: "A b c", 5: None, 6: "", 7: "é b"}
    assert sorted(kept(corpus_pipeline.drop_copies, spark, texts)) == [2, 4, 5, 7]
    assert sorted(kept(corpus_pipeline.drop_copies, spark, {8: "", 9: " "})) == [9]


def test_the_first_of_near_duplicates_stays(spark):
    text = words(1)
    texts = {3: " ".join(text), 4: " ".join(text[:-1] + ["other"]), 5: " ".join(words(2)), 6: " ".join(text[:40]), 7: None, 8: ""}
    assert kept(corpus_pipeline.drop_near_duplicates, spark, texts) == {i: t for i, t in texts.items() if i != 4}


def test_a_single_source_is_taken_whole(spark):
    texts = {i: " ".join(words(i, 50 + i)) for i in range(20)}
    # Texts without words have nothing to add to a mix.
    assert kept(corpus_pipeline.mix_sources, spark, texts | {50: None, 51: ""}) == texts


def test_token_ids_stand_for_the_text(spark, tmp_path, monkeypatch):
    # A made-up vocabulary: the 256 bytes and one merge.
    tokens = [bytes([b]) for b in range(256)] + [b"ab"]
    lines = [f"{base64.b64encode(t).decode()} {rank}" for rank, t in enumerate(tokens)]
    (tmp_path / "byte_bpe_multi_50k.tiktoken").write_text("\n".join(lines))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = documents(spark, {1: "abba", 2: None, 3: "", 4: "é"})
    found = {r.doc_id: (list(r.token_ids), r.n_tokens, r.exact) for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert found == {1: ([256, 98, 97], 3, True), 2: ([], 0, True), 3: ([], 0, True), 4: ([195, 169], 2, True)}


@pytest.mark.parametrize("stage", [s for name, s in corpus_pipeline.STAGES if name not in ("toxicity", "encoding")])
def test_no_documents(spark, stage):
    assert kept(stage, spark, {}) == {}
