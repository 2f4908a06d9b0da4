"""Every stage of the pipeline on odd rows. The texts are made up here."""

import random

import pytest

import corpus_pipeline

#: Names that the stages might use for columns of their own.
CLASHING = ["language", "rows", "row", "kept_text", "shard", "doc", "order", "component_id", "_row"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(400)] for lang, letters in (("en", "abcdefgh"), ("fr", "hijklmno"))}
    texts = [(lang, " ".join(draw.choices(words[lang], k=draw.randint(60, 200)))) for lang in ("en", "fr") for _ in range(40)]
    passage = " ".join(draw.choices(words["en"], k=80))
    texts += [texts[0], texts[0], ("en", texts[1][1] + " more"), ("en", texts[2][1] + " " + passage), ("en", texts[3][1] + " " + passage), (None, None), ("en", ""), ("en", "12 !"),
              ("en", " ".join(draw.choices(words["en"], k=60_000)))]
    rows = [(i, text, lang, f"s{i % 3}" if i % 7 else None, len(text or ""), *["x"] * len(CLASHING)) for i, (lang, text) in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING))


def test_stages_keep_columns_and_clean_documents(spark, docs):
    left = {row.doc_id: row.text for row in docs.collect()}
    current = docs
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, current, "")
        if name == "packing":
            assert {row.doc_id for row in found.collect()} == {row.doc_id for row in current.collect()}
            break
        assert found.columns == docs.columns, name
        assert all(row[c] == "x" for row in found.limit(5).collect() for c in CLASHING)
        current = found.checkpoint()
        kept = {row.doc_id: row.text for row in current.collect()}
        if name == "languages":
            assert left.keys() - kept.keys() == {85, 86, 87}
        if name == "near duplicates":
            assert left.keys() - kept.keys() == {80, 81, 82} and current.count() == len(kept)
        if name == "repeated passages":
            # one document held another's text and a passage, the next both of another's text and that passage
            assert {i for i in kept if kept[i] != left[i]} == {83} and len(kept[83].split()) == 80 and left.keys() - kept.keys() == {84}
        left = kept


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_of_an_empty_table(spark, docs, name, stage):
    assert stage(spark, docs.limit(0), "").count() == 0
