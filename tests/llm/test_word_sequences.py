"""Repetition rules, periodic runs and token alignment against plain versions, and on odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from cohortlens.llm.periodic_runs import periodic_runs, run_digests
from cohortlens.llm.repetition import check_repetition, measure_texts
from cohortlens.llm.token_alignment import SECOND_IDS, align_document_tokens, align_tokens, common_ends, tokenizers_of

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words: list, shortest: int = 12) -> list[tuple]:
    """Every run as (start, length, period): all periods are tried, smallest first."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        at = 0
        while at < n - period:
            start = at
            while at < n - period and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(shortest, 2 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(count: int) -> list[str]:
    """Random words of small alphabets, loops, loops within loops, and sequences known to hold many runs."""
    rng, texts = random.Random(7), []
    for k in range(count):
        letters = rng.choice([1, 2, 3, 9])
        if k % 4 == 0:
            words = [rng.randrange(letters) for _ in range(rng.randrange(200))]
        elif k % 4 == 1:
            words = []
            while len(words) < 150:
                words += [rng.randrange(letters) for _ in range(rng.randrange(1, 40))] * rng.randrange(1, 5)
        elif k % 4 == 2:
            loop, words = [rng.randrange(letters) for _ in range(rng.randrange(1, 5))], []
            while len(words) < 250:  # loops of one small period that meet out of step
                words += loop * rng.randrange(9, 40) + loop[:rng.randrange(len(loop) + 1)]
        else:
            words = [bin(i).count("1") % 2 for i in range(rng.randrange(300))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(f"w{w}" for w in words))
    return texts


def test_runs_equal_those_of_all_periods(spark):
    texts = made_up_texts(160)
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                              ["doc_id"]).collect()}
    for k, text in enumerate(texts):
        words = text.split()
        want = plain_runs(words)
        assert [tuple(r) for r in got[k].runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert got[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_longest_run_and_ties(spark):
    loop = " ".join(["a b c"] * 5)
    rows = run_digests(spark.createDataFrame([(1, f"{loop} x y {loop}"), (2, "no run here")], "doc_id long, text string"))
    first, second = rows.orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 15, 3, 5000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)


def test_repetition_measures_equal_plain_counts(spark):
    texts = made_up_texts(120) + ["# a | b\n\n# a | b\n \n é", "x"]
    got = {r.doc_id: r for r in measure_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                              ["doc_id"]).collect()}
    for k, text in enumerate(texts):
        words = re.findall(WORD, text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        longest = max((n for n in range(8, len(words)) if max(Counter(
            tuple(words[i:i + n]) for i in range(len(words) - n + 1)).values()) > 1), default=0) if len(words) < 60 else None
        row = got[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert longest is None or row.longest_repeat == longest


def test_rules_keep_good_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = check_repetition(spark, folder).where("n_words >= 20").join(labels, "doc_id").select("kept", "quality").collect()
    right = sum(r.kept == bool(r.quality) for r in rows)
    assert right >= 0.97 * len(rows)


@pytest.fixture(scope="module")
def files():
    held = os.environ["TOKENIZER_DIR"]
    return os.path.join(held, "byte_bpe_50k.json"), os.path.join(held, "piece_bpe_32k.model")


def test_common_ends():
    rng = random.Random(3)
    for _ in range(3000):
        a = sorted(rng.sample(range(90), rng.randrange(60)))
        b = sorted(set(a[:rng.randrange(60)]) | set(rng.sample(range(90), rng.randrange(30))))
        at_a, at_b = common_ends(a, b)
        assert [a[i] for i in at_a] == [b[j] for j in at_b] == sorted(set(a) & set(b))


def test_alignment_equals_plain_encoding(spark, files):
    from tokenizers import Tokenizer

    rng, known = random.Random(5), tokenizers_of(*files)
    plain = Tokenizer.from_file(files[0])
    plain.encode_special_tokens = True
    parts = ["the", "tokenizer", "Größe", "日本", "<s>", "<|endoftext|>", "x;\r", "<0x0A>", "\x00", "🙂", " ", " ", "\n", "\t", "▁"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(50))) for _ in range(400)]
    got = {r.doc_id: r for r in align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                             ["doc_id"], *files).collect()}
    for k, text in enumerate(texts):
        a, b = plain.encode(" " + text, add_special_tokens=False).ids, known.pieces.encode(text)
        if not text or b"".join(known.second[i] for i in b) != b" " + text.encode():
            assert (got[k].n_a, got[k].n_b, got[k].links, got[k].groups) == (0, 0, [], "")
            continue
        ends, total = [{}, {}], 0
        for side, ids in enumerate((a, b)):
            total = 0
            for place, i in enumerate(ids):
                total += len((known.first, known.second)[side][i])
                ends[side][total] = place
        groups, links, last = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            now = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[last[0]:now[0]])) + "|" + ",".join(map(str, b[last[1]:now[1]])))
            links.append(a[now[0] - 1] * SECOND_IDS + b[now[1] - 1])
            last = now
        assert (got[k].n_a, got[k].n_b, got[k].links, got[k].groups) == (len(a), len(b), links, ";".join(groups))


def test_pair_counts_of_documents(spark, tmp_path, files):
    texts = ["the cat", "the cat the", None, "", "the cat"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = align_document_tokens(spark, str(tmp_path), *files).orderBy("doc_id").collect()
    # " the" is linked four times, " cat" three times.
    assert [r.count_sum for r in rows] == [7, 11, 0, 0, 7]
    assert [r.n_best for r in rows] == [r.n_links for r in rows] == [2, 3, 0, 0, 2]
    assert [bool(r.groups_sha256) for r in rows] == [True, True, False, False, True]


def test_odd_rows(odd, none, files):
    """Nulls, empty, long and repeated texts and clashing columns give one row each, in every operator."""
    for run in (lambda d: periodic_runs(d, d.columns), lambda d: measure_texts(d, d.columns),
                lambda d: align_tokens(d, d.columns, *files)):
        assert run(odd).count() == odd.count()
        assert run(none).count() == 0
        assert [r.doc_id for r in run(odd).where("text is null").collect()] == [3]
