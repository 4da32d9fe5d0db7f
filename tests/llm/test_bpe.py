import hashlib
import os
import random
import struct

import pytest
import tiktoken

from tests.llm.helpers import documents
from tripflow.llm import bpe
from tripflow.llm.perfect_hash import PerfectHash, digests


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return bpe.Tokenizer(ranks)


def ids_of(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


def test_perfect_hash_gives_every_key_its_own_slot():
    for n in (1, 2, 5, 3000):
        keys = [b"key %d" % i for i in range(n)]
        assert sorted(PerfectHash(keys).slots(digests(keys)).tolist()) == list(range(n))


def test_random_texts_encode_as_the_library_does(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "WINDOW_CHARS", 7)  # every text spans several windows
    parts = ["a", "'", "re", "ll", " ", "  ", "\n", "12", "é", "é", "世界", "🙂", "!", "don't",
             "zxqvj", "the"]
    draw = random.Random(5)
    for _ in range(2000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 30)))
        assert ids_of(tokenizer.encode(text)) == library.encode_ordinary(text)


def test_one_very_long_word(tokenizer, library):
    text = "".join(random.Random(2).choices("abcdeé", k=30_000))
    assert ids_of(tokenizer.encode(text)) == library.encode_ordinary(text)


def test_documents_round_trip(spark, tokenizer, library):
    texts = ["Hello  world", None, "", "Hello  world", "x" * 5000 + "\n\tend ", "<|endoftext|>"]
    docs = documents(spark, texts)
    encoded = bpe.encode_documents(docs, tokenizer, decoded=True)
    assert {r.doc_id: ids_of(r.ids) for r in encoded.collect()} == {
        i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    for decoded in (encoded, bpe.decode_documents(encoded, tokenizer)):
        assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == {
            i: t or "" for i, t in enumerate(texts)}


def test_empty_table(spark, tokenizer):
    assert bpe.encode_documents(documents(spark, []), tokenizer).collect() == []


def test_job_digests(spark, small_dir, library):
    from tripflow.llm import jobs
    texts = {r.doc_id: r.text or "" for r in
             spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = jobs.token_digests(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
