"""The ready-made corpus runs over a small folder, against plain Python.  All texts, people and secrets are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from cohortlens.llm import decontamination, mixing, personal_data, secrets, sharding, token_files

PASSAGE = "seven grey herons stood beside the frozen lake and waited for the first light of spring to return"
SECRETS = {
    "assign": (re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
               lambda m: len(m[2]) >= 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)}
NOUNS = "river garden window market teacher engine letter bridge summer doctor island winter forest castle".split()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(rng: random.Random, sentences: int = 9) -> str:
    return " ".join(f"The {rng.choice(NOUNS)} near the {rng.choice(NOUNS)} was {rng.randint(2, 90)} years older than any "
                    f"{rng.choice(NOUNS)} of the {rng.choice(NOUNS)}." for _ in range(sentences))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    pieces = ["token", "Api_Key", "password", "=", ": ", "'", "\"", " ", "abc123", "AKIA", "ABCDEFGH12345678", "0af3" * 6, "é", "\n",
              "a@b.example", "+49 30 1234567", "10.0.0.1", "x"]
    found = {i: "".join(rng.choices(pieces, k=rng.randint(1, 60))) for i in range(150)}
    found |= {i: prose(rng) for i in range(200, 400)}
    found |= {500: found[200], 501: found[200] + " Again.", 502: f"{prose(rng)} {PASSAGE}. {prose(rng)}", 503: None, 504: ""}
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or "")) for i, t in texts.items()]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "benchmark": ([(10, PASSAGE), (9, PASSAGE), (3, None)], "item_id long, text string"),
              "labels": ([(i, int(i >= 200), 0) for i in texts if i % 2 and i < 400], "doc_id long, quality int, toxic int")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_secret_scan_equals_its_patterns(spark, folder, texts):
    got = {r.doc_id: r for r in secrets.scan_document_secrets(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = sorted((m.start(), turn, m.end(), kind) for turn, (kind, (pattern, fits)) in enumerate(SECRETS.items())
                       for m in pattern.finditer(text or "") if fits(m))
        assert got[doc_id].base_sha256 == sha(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)), text
        assert [got[doc_id][f"n_{k}"] for k in SECRETS] == [sum(s[3] == k for s in spans) for k in SECRETS]


def test_personal_data_digest_holds_the_plain_spans(spark, folder, texts):
    for r in personal_data.find_document_personal_data(spark, folder).collect():
        plain = [f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in personal_data.plain_spans(texts[r.doc_id] or "")]
        assert r.base_sha256 == sha(",".join(plain)) and set(plain) <= set(r.spans.split(","))


def test_benchmark_items_are_digested_in_the_order_of_their_text(spark, folder):
    got = {r.doc_id: r for r in decontamination.decontaminate_documents(spark, folder).collect()}
    assert [i for i, r in got.items() if r.contaminated] == [502]
    assert (got[502].n_hit, got[502].n_items, got[502].items_sha256) == (len(PASSAGE.split()), 2, sha("10,9"))
    assert got[503].items_sha256 == sha("")


def test_sharded_documents_carry_their_checksum_and_next_shard(spark, folder, texts):
    rows = sharding.shard_documents(spark, folder, 16).collect()
    more = {r.doc_id: r.shard for r in sharding.shard_documents(spark, folder, 17).collect()}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.grown_shard) == (len(data) + 1, zlib.crc32(data), more[r.doc_id])
        assert r.grown_shard in (r.shard, 16)


def test_token_files_are_reported_with_the_checksum_of_their_ids(spark, folder, texts):
    name = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(name):
        pytest.skip("no tokenizer files")
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(name), 0
    for r in sorted(token_files.tokenize_documents(spark, folder).collect()):
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert tuple(r) == (r.doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)


def test_mixed_sources_come_near_their_targets(spark, folder, texts):
    words, got = {i: len((t or "").split()) for i, t in texts.items()}, defaultdict(list)
    for r in mixing.mix_sources(spark, folder).collect():
        assert r["size"] == words[r.doc_id] and r.taken <= 2 * r["size"]
        got[[None, "a", "b"][r.doc_id % 3]].append(r)
    assert sum(rows[0].target for rows in got.values()) == pytest.approx(1.5 * sum(words.values()))
    for rows in got.values():
        assert rows[0].source_size == sum(r["size"] for r in rows)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 2 * max(r["size"] for r in rows)
