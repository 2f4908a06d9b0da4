"""Operators on documents against brute-force answers over small texts made up here."""

import hashlib
import random
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedloom.llm import near_duplicates as near
from feedloom.llm.languages import identify_languages, learn_dictionaries
from feedloom.llm.mixing import mix_sources, mixed_documents, target_sizes
from feedloom.llm.near_duplicates import near_duplicates
from feedloom.llm.packing import best_two_fit, pack_documents
from feedloom.llm.repeated_passages import without_repeated_passages
from feedloom.llm.token_files import TokenFile, read_token_files, tokenizer_file, write_token_files
from feedloom.llm.tokens import TokenIds
from feedloom.session import work_folder

SCHEMA = "doc_id long, text string, source string, lang string, node string, row string, size string"
ODD = [None, "", "  \n", "one", "One", "two words", "!!", "a\u00a0b \u3000 c", "x" * 70_000, "word " * 30_000]


def _texts() -> list[str]:
    """Random prose with near copies, exact copies and shared passages."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(1, 7))) for _ in range(900)]
    texts = [draw.choices(words, k=draw.randint(1, 300)) for _ in range(60)]
    passage = draw.choices(words, k=70)
    for i in range(60):
        copy = list(texts[i % 8] if i % 2 else texts[i])
        for _ in range(draw.randint(0, max(1, len(copy) // 12))):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        at = draw.randint(0, len(copy))
        texts.append(copy[:at] + passage[draw.randint(0, 9) :] + copy[at:] if i % 5 == 0 else copy)
    return [" ".join(t) for t in texts] + [" ".join(texts[3])] * 5


@pytest.fixture(scope="module")
def rows():
    texts = _texts() + ODD
    order = random.Random(1).sample(range(1000), len(texts))
    return [(i, t, ("b", "a", None)[i % 3], "en", "n", "r", "s") for i, t in zip(order, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd_ids(spark):
    """Repeated rows, one id with two texts, and rows without id."""
    long = " ".join(f"w{i}" for i in range(80))
    return spark.createDataFrame([(1, long, "a"), (1, long, "a"), (1, "other text", "a"), (None, long, None), (None, None, None), (7, long, "b")], "doc_id long, text string, source string")


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + 2]) for j in range(max(1, len(w) - 1))} if w else set()
    component = _components(sets)
    found = near_duplicates(docs, shingle_words=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert len(found) == len(rows)


def _components(sets: dict[int, set]) -> dict[int, int]:
    """The smallest id reachable over pairs with a similarity of 0.8 or more."""
    component, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[b] < component[a] and 100 * (both := len(sets[a] & sets[b])) >= 80 * len(sets[a] | sets[b]) and both:
                    component[a], changed = component[b], True
    return component


@pytest.mark.parametrize("weight", [near.BLOCK_WEIGHT, 6000])
def test_a_large_group_of_copies_is_compared_whole(spark, monkeypatch, weight):
    """Copies of one made-up text, many of them just too different from it but not from each other."""
    monkeypatch.setattr(near, "BLOCK_WEIGHT", weight)
    draw = random.Random(11)
    text, sets, rows = [f"w{i}" for i in range(150)], {}, []
    families = [dict.fromkeys(draw.sample(range(150), 9), f"f{k}") for k in range(12)]
    for i in range(160):
        changes = dict(families[i % 12]) if i % 3 else {}
        changes |= {at: f"e{i}" for at in draw.sample(range(150), draw.randint(0, 9))}
        words = [changes.get(at, word) for at, word in enumerate(text)]
        sets[i] = set(zip(words, words[1:]))
        rows.append((i, " ".join(words)))
    expected = _components(sets)
    assert 3 < len(set(expected.values())) < 150
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_shared_shingles_are_counted_exactly(monkeypatch):
    monkeypatch.setattr(near, "CELLS", 40)  # a few shingles at a time
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 60, n).astype(np.uint64)) for n in (1, 5, 30, 80, 200)]
    left, right = np.array([0, 2, 4]), np.array([1, 3])
    assert near.shared_shingles(sets, left, right).tolist() == [[len(np.intersect1d(sets[a], sets[b])) for b in right] for a in left]


def test_repeated_passages_match_every_window(docs, rows):
    seen, expected = set(), {}
    for i, text, *_ in sorted(rows):
        w = (text or "").encode().split()
        windows = [tuple(w[j : j + 50]) for j in range(len(w) - 49)] if len(w) < 1000 else [tuple(w[:50])] * (len(w) - 49)
        covered = {k for j, window in enumerate(windows) if window in seen for k in range(j, j + 50)}
        seen.update(windows)
        kept = b" ".join(x for j, x in enumerate(w) if j not in covered)
        expected[i] = (len(w), len(covered), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in without_repeated_passages(docs).collect()} == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_equal_the_tokenizers_own(rows, name):
    path = tokenizer_file(name)
    encoder, tokenizer = TokenIds(path, limit=500), Tokenizer.from_file(path)
    markers = ["Texts end with <|endoftext|> here.", "a<|startoftext|>b  <|endoftext|>\n\n c <|ENDOFTEXT|> <|endoftext|"]  # made up for the test
    for text in [r[1] for r in rows if r[1] and len(r[1]) < 9999] + [" it's  \n\n x\t\u00a0  y I'LL 123 é\u0301 ſ İ ", "a\u2028 \n b", *markers]:
        assert encoder.encode(text.encode()) == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def test_token_files_round_trip(spark, docs, rows):
    path, folder = tokenizer_file("word_bpe_49k.json"), work_folder(spark, "test-tokens")
    write_token_files(docs, folder, path, end_id=1)
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for i, text, *_ in sorted(rows):
        ids = array("I", tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        expected.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, folder).collect())) == expected
    path = spark.read.format("binaryFile").load(folder).select("path").first()[0]
    with TokenFile(path) as file:  # one document alone
        assert zlib.crc32(file.ids(2)) in {e[3] for e in expected}


def test_packing_is_gapless_and_tight(docs, rows):
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, room=128).orderBy("sequence_id", "offset").collect()
    ends = {}
    for p in pieces:
        assert p.offset == ends.get(p.sequence_id, 0) and p.offset + p.length <= 128 and (p.piece == 0 or p.length == 128)
        ends[p.sequence_id] = p.offset + p.length
    assert {p.doc_id for p in pieces} == {r[0] for r in rows}
    assert len(ends) <= sum(p.length for p in pieces) / 128 * 1.03 + 1


def test_two_pieces_replace_the_smallest():
    bins, offsets = best_two_fit(__import__("numpy").array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] != bins[1] and sorted(offsets) == [0, 0, 6, 8]


def test_targets_are_shared_again():
    assert target_sizes([10, 100, 90], [5, 2, 1], 3) == pytest.approx([30, 170 * 2 / 3, 170 / 3])
    assert target_sizes([], [], 3) == []


def test_mix_meets_its_targets(docs, rows):
    found = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    by = {}
    for r in found:
        by.setdefault(r.source, []).append(r)
        assert r.taken <= 3 * r.size and r.taken == len(r.takes) * r.size
    sizes = [sum(r.size for r in by[s]) for s in ("a", "b", None)]
    for s, size, target in zip(("a", "b", None), sizes, target_sizes(sizes, [5, 2, 1], 3)):
        assert {(r.source_size, round(r.target, 3)) for r in by[s]} == {(size, round(target, 3))}
        gap = target - sum(r.taken for r in by[s])
        unused = [r.size for r in by[s] if r.size and r.taken <= (target // size) * r.size]
        assert -max(r.size for r in by[s]) / 2 - 1 <= gap <= min(unused, default=0) / 2 + 1
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in found}
    words = mixed_documents(docs).agg(F.sum(F.size(F.expr(r"regexp_extract_all(text, '[^ \\t-\\r]+', 0)")))).first()[0]
    assert words == sum(r.taken for r in found)
    assert {r.text for r in mixed_documents(docs).select("text").collect()} <= {r[1] for r in rows}  # whole and unaltered


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs.where(held), learn_dictionaries(docs.where(~held))).join(docs, "doc_id").where("lang is not null and lang_pred <> 'und'")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.max("score")).first()
    assert right > 0.95 and score <= 1


def test_copies_take_one_place_in_a_dictionary(spark):
    copies = [("en", f"copied text {i % 3}") for i in range(90)]
    others = [("en", f"text {chr(97 + i)}") for i in range(17)]
    learned = learn_dictionaries(spark.createDataFrame(copies + others, "lang string, text string"), texts=20)["en"]
    assert learned.count(b"copied") == 3 and all(b"text " + bytes([97 + i]) in learned for i in range(17))


def test_a_very_long_text_keeps_its_language(spark):
    draw = random.Random(3)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(3, 9))) for _ in range(3000)] for lang, letters in (("en", "abcdefghij"), ("fr", "fghijklmno"))}
    dictionaries = {lang: " ".join(draw.choices(known, k=25_000)).encode() for lang, known in words.items()}
    long = " ".join(draw.choices(words["fr"], k=7_300_000))
    assert len(long) > 50_000_000
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.udf(lambda _: long)("id").alias("text"))
    assert [(r.lang_pred, r.rejected) for r in identify_languages(docs, dictionaries).collect()] == [("fr", False)]


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "hello there")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, {"en": b"hello there you", "fr": b"bonjour madame"}).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en"}


def test_repeated_and_missing_ids(odd_ids):
    near = near_duplicates(odd_ids).collect()
    assert len(near) == 6 and {r.component_id for r in near if r.n_shingles == 76} == {1}
    assert sorted(r.n_removed for r in without_repeated_passages(odd_ids).collect()) == [0, 0, 0, 0, 0, 80]
    assert mix_sources(odd_ids).count() == 6
    assert pack_documents(odd_ids, tokenizer_file("byte_bpe_50k.json"), 2).count() == 6


def test_small_documents_fill_the_gap(spark):
    """Made up: the large document doesn't fit the source's target, the small ones behind it do."""
    docs = spark.createDataFrame([(i, "w " * n, "a") for i, n in enumerate([900, *[10] * 30])] + [(100, "w " * 100, "b")], "doc_id long, text string, source string")
    found = mix_sources(docs, weights=(1, 3)).join(docs.select("doc_id", "source"), "doc_id").where("source = 'a'").collect()
    assert found[0].target == 1000 and abs(sum(r.taken for r in found) - 1000) <= 5


def test_token_files_of_an_empty_table(spark, empty):
    folder = work_folder(spark, "test-no-tokens")
    write_token_files(empty, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert read_token_files(spark, folder).count() == 0


def test_empty_tables(empty):
    for result in (near_duplicates(empty), without_repeated_passages(empty), mix_sources(empty), mixed_documents(empty),
                   pack_documents(empty, tokenizer_file("byte_bpe_50k.json"), 2), identify_languages(empty, learn_dictionaries(empty))):
        assert result.count() == 0


def test_copies_of_texts_and_of_their_parts(spark):
    """Made up: whole copies, parts of other texts and texts that several others hold, in any order of ids."""
    random = np.random.default_rng(5)
    parts = [[f"w{n}" for n in random.integers(0, 10**6, size)] for size in (49, 50, 51, 80, 120, 200)]
    texts = [[word for part in random.integers(0, len(parts), random.integers(1, 4)) for word in parts[part]] for _ in range(60)]
    texts += [texts[i] for i in (3, 3, 7, 9)] + [["x", *texts[5]], [*texts[8], "x"]]
    seen, expected = set(), {}
    for i, words in enumerate(texts):
        windows = [tuple(words[j : j + 50]) for j in range(len(words) - 49)]
        expected[i] = len({k for j, window in enumerate(windows) if window in seen for k in range(j, j + 50)})
        seen.update(windows)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in without_repeated_passages(docs).collect()} == expected


def test_anchors_of_many_texts_come_in_short_batches():
    """They take up to as much memory as the texts."""
    from feedloom.llm.repeated_passages import _emit_anchors

    texts = pa.record_batch({"row": pa.array(range(1000)), "doc_id": pa.array(range(1000)), "words": pa.array([b"%d " % i * 60 for i in range(1000)])})
    found = [batch.column("doc_id").to_pylist() for batch in _emit_anchors(50)(iter([texts]))]
    assert {i for ids in found for i in ids} == set(range(1000)) and max(len(set(ids)) for ids in found) <= 256
