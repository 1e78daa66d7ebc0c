"""Operators on whole tables against brute force, on small made-up rows."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import mixing, near_duplicates, neighbours, sharding, token_files
from cohortlens.llm.tables import stored


def _shingles(text: str | None, length: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def _groups(rows: list, length: int, percent: int) -> dict:
    sets = [(i, _shingles(t, length)) for i, t in rows]
    name = {i: i for i, _ in rows}
    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if x and 100 * len(x & y) >= percent * len(x | y) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = {k: low if v == high else v for k, v in name.items()}
    return name


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, length, percent):
    rng = random.Random(length)
    rows = []
    for size in (3, 8, 15, 40, 150):  # many edited copies of one text for each size
        base = [f"w{rng.randrange(10_000)}" for _ in range(size)]
        for _ in range(45):
            copy = list(base)
            for _ in range(rng.choice((0, 1, 1, 2, 2, 3, 4))):
                copy[rng.randrange(size)] = f"v{rng.randrange(40)}"
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, length, percent).collect()}
    assert got == _groups(sorted(rows), length, percent)


@pytest.mark.parametrize("seed", range(3))
def test_hundreds_of_copies_of_one_text_equal_a_comparison_of_all_pairs(spark, seed):
    """Copies with words replaced, cut short or added to, some in families of their own, too far apart to be one group."""
    rng, rows = random.Random(seed), []
    base = [f"w{k}" for k in range(90)]
    while len(rows) < 420:
        own = list(base)
        for _ in range(rng.randrange(14)):
            own[rng.randrange(90)] = f"v{rng.randrange(60)}"
        own = own[rng.randrange(12):90 - rng.randrange(25)] + [f"end{rng.randrange(4)}"] * rng.randrange(8)
        for _ in range(rng.choice((1, 1, 1, 2, 9))):
            copy = list(own)
            copy[rng.randrange(len(copy))] = f"v{rng.randrange(60)}"
            rows.append((len(rows), " ".join(copy)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == _groups(rows, 4, 85)


@pytest.mark.parametrize("documents", [100, 10 ** 6, 10 ** 10])
@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_key_in_corpora_of_every_size(documents, percent):
    rng = np.random.default_rng(documents % 97 + percent)
    seen_doubled = 0
    for _ in range(1500):
        size = int(rng.integers(7, 400))
        x = rng.integers(0, 1 << 63, size).astype(np.uint64)
        lost = int(rng.integers(0, size // 5 + 1))
        y = np.concatenate([x[lost:], rng.integers(0, 1 << 63, int(rng.integers(0, size // 5 + 1))).astype(np.uint64)])
        x, y = np.unique(x), np.unique(y)
        common = len(np.intersect1d(x, y))
        if 100 * common >= percent * (len(x) + len(y) - common) and not np.array_equal(x, y):
            keys = [near_duplicates.signatures(s, percent, documents) for s in (x, y)]
            assert len(np.intersect1d(*keys))
            seen_doubled += near_duplicates.band_of(len(x), percent, documents).doubled > 0
    assert documents < 10 ** 9 or seen_doubled  # keys less one shingle are in use


def test_near_duplicates_of_odd_rows(odd, none):
    got = near_duplicates.near_duplicates(odd).collect()
    assert len(got) == 10
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 1, 9: 9, None: None}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_one_row_of_each_group_is_kept_whatever_its_id(spark, odd, none):
    def text(name: str, last: str = "end") -> str:
        return " ".join(f"{name}{i}" for i in range(40)) + " " + last

    rows = [(1, text("a")), (1, text("a")), (2, text("a", "stop")),  # repeated in full, and a near copy
            (3, text("b")), (4, text("b")), (4, text("c")),  # two texts under one id, one of them a copy
            (None, text("d")), (None, text("d", "stop")), (None, text("d")),  # no id at all
            (5, text("e")), (None, text("e", "stop")), (6, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, (r.text or "")[:2]) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a0"), (3, "b0"), (4, "c0"), (None, "d0"), (5, "e0"), (6, ""), (None, "")],
                                           key=str)
    assert near_duplicates.keep_one_of_each(odd).columns == odd.columns
    assert near_duplicates.keep_one_of_each(none).count() == 0


def test_a_text_without_an_id_links_its_near_copies(spark):
    words = [f"w{i}" for i in range(60)]
    first, last = ["a b c d", *words[4:]], [*words[:-4], "e f g h"]  # near the whole text, but not each other
    docs = spark.createDataFrame([(1, " ".join(first)), (None, " ".join(words)), (2, " ".join(last))],
                                 "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {1: 1, None: 1, 2: 1}


def test_neighbours_equal_all_cosines(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 12)).round(1)
    vectors[100:180] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0, None] * 6), (950, [1.0, 2.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    usable = neighbours.usable(table)
    got = {}
    for r in neighbours.nearest_neighbours(usable.where("id % 50 = 0"), usable, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = {q: sorted(((i, round(float(unit[q] @ unit[i]), 12)) for i in range(300) if i != q),
                      key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 300, 50)}
    assert got == want


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_one(spark, odd, none):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r for r in sharding.assign_shards(rows, shards=16).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(rows, shards=17).collect()}
    moved = [i for i in after if after[i] != before[i].shard]
    assert {after[i] for i in moved} == {16} and 0.8 < len(moved) * 17 / 20_000 < 1.2
    for shard in range(16):
        slots = sorted(r.slot for r in before.values() if r.shard == shard)
        assert slots == list(range(len(slots))) and 1100 < len(slots) < 1400
    placed = sharding.assign_shards(odd, shards=2)
    assert placed.count() == placed.select("shard", "slot").distinct().count() == 10
    assert sharding.assign_shards(none).count() == 0 and {r.shard for r in sharding.assign_shards(odd, shards=1).collect()} == {0}


def test_mix_meets_its_targets(spark, odd, none):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), f"s{min(i % 9, 4)}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    units = mixing.units_of(docs)
    mixed = mixing.allot(units).toPandas()
    assert len(mixed) == 6000 and (mixed.copies <= 2).all()
    taken = (mixed["copies"] * mixed["size"]).groupby(mixed.source).sum()
    target = mixed.groupby("source").target.first()
    assert abs(taken - target).max() <= 60
    assert target.sum() == pytest.approx(1.5 * mixed["size"].sum()) and (target <= 2 * mixed.groupby("source")["size"].sum() + 1e-6).all()
    again = mixing.allot(units.repartition(7)).toPandas()
    assert dict(zip(again.doc_id, again.copies)) == dict(zip(mixed.doc_id, mixed.copies))
    assert mixing.mix_documents(odd).columns == odd.columns and mixing.mix_documents(none).count() == 0


def test_token_files_give_back_what_the_tokenizer_says(spark, odd, none, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's The END... of-the 42nd", "a\x1cb c\xa0d", "Straße ÉCOLE, naïve!? x'll", "<|endoftext|> <|EndOfText|> !", "",
             None, "word " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "t"), path)
    got = token_files.read_frames(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(got, texts, strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END]
        assert np.frombuffer(row.tokens, "<u4").tolist() == want and (row.start, row.n_tokens) == (start, len(want))
        start += len(want)
    assert token_files.read_frames(spark, str(tmp_path / "t"), [2]).collect() == [got[2]]
    for name, rows in (("odd", odd), ("none", none)):
        token_files.write_token_files(rows, str(tmp_path / name), path)
        assert token_files.read_frames(spark, str(tmp_path / name)).count() == rows.count()


def test_remembered_words_have_the_ids_that_the_tokenizer_gives_them():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = token_files.Encoder(path), Tokenizer.from_file(path)
    rng = random.Random(9)
    # Made-up words; an accent joins the small h, j and t here, but not the capitals.
    words = ["H\u0331a", "J\u030cab", "T\u0308", "I\u0307s", "(So).", "say\"", "a_b_", "ja\xf3,", "DON'T!'", "X<|endoftext|>."]
    words += ["".join(rng.choices("aehstAHT'.,#)_7\xe9\u0331\u0308", k=rng.randint(1, 9))) for _ in range(5000)]
    for word in words:
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids


def test_new_words_of_plain_letters_need_the_model_alone(monkeypatch):
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode(", ) ###")
    monkeypatch.setattr(encoder, "_tokenizer", None)
    assert encoder.encode("Newword, OTHERWORD) lastword###") == encoder.encode("newword , otherword ) LASTWORD ###") != b""


def test_texts_of_many_segments_have_one_list_of_edits(spark, monkeypatch):
    """Each text is compared with one leader, not with one for every group of segments that it is in."""
    chance, rows = random.Random(5), {}
    base = [f"w{k}" for k in range(400)]
    # Invented texts, each with other words changed, so that most are alike but not linked.
    texts = [" ".join(w if chance.random() > 0.03 else f"x{chance.random()}" for w in base) for _ in range(80)]
    whole = near_duplicates.stored

    def counted(df, name):
        result = whole(df, name)
        rows[name] = result.count()
        return result
    monkeypatch.setattr(near_duplicates, "stored", counted)
    near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert 0 < rows["crowds"] <= len(texts)


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}
    before = shuffles()
    table = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("key")).count(), "counts")
    deadline = time.monotonic() + 20  # files are removed in the background
    while shuffles() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffles() - before and table.count() == 100
