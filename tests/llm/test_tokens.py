from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from larkspur.llm.pieces import LATIN, PieceMemory, encode_texts, id_memory, read_tokenizer
from larkspur.llm.token_counts import Transducer, count_tokens, document_token_counts
from larkspur.llm.token_files import document_token_files, read_tokens, token_index, write_tokens
from tokenizers import Tokenizer

ODD = ["", " ", "a  b", "a \n b  ", "   b", "x\x1c\x1d y", "<|endoftext|>", "a<|endoftext|> b<|endof text|>",
       "it's 've  'll", "é" * 10, " " * 50 + "x", "中文 字", "a" * 5000, "ΣΣ İ", "KAYSERİ, ANKARA",
       "a  b", "a\xa0  b", "e ́x"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def model(request, tokenizer_dir):
    return read_tokenizer(request.param, tokenizer_dir)


def test_counts_and_ids_equal_the_library_for_any_chunk_size(model):
    rng = random.Random(4)
    parts = [" ", "\n", "İ", "a", "b", "'s", "1", "!", "é", " ", "<|endoftext|>", "\x1f"]
    texts = ODD + ["".join(rng.choices(parts, k=50)) for _ in range(400)]
    want = [e.ids for e in Tokenizer.from_str(model).encode_batch(texts, add_special_tokens=False)]
    for chunk in (1, 7, 64, 16_384):
        assert Transducer(model).count(texts, chunk) == [len(ids) for ids in want]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode_texts(model, texts)] == want


def test_token_counts_of_odd_rows(docs_of, model):
    texts = [None, *ODD, "word " * 600]
    rows = {r.doc_id: r for r in count_tokens(docs_of(texts), model).collect()}
    tokenizer = Tokenizer.from_str(model)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert rows[i][1:] == (len((text or "").encode()), n, n > 512)
    assert count_tokens(docs_of(texts).limit(0), model).count() == 0


def test_files_give_back_every_id_in_key_order(spark, docs_of, model, tmp_path):
    texts = [None, *ODD, *[f"row {i} of the table" for i in range(300)], "long " * 50_000]
    docs = docs_of(texts)
    write_tokens(docs.repartition(5), model, f"{tmp_path}/t")
    tokenizer, start = Tokenizer.from_str(model), 0
    rows = token_index(spark, f"{tmp_path}/t").orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    some = {r.key: np.frombuffer(r.ids, "<u4")[-1] for r in read_tokens(spark, f"{tmp_path}/t", [3, 40]).collect()}
    assert some == {3: 2, 40: 2}


def test_repeated_keys_and_empty_table(spark, model, tmp_path):
    rows = spark.createDataFrame([(5, "b"), (5, "a"), (5, "a"), (-1, None), (None, "")], "doc_id long, text string")
    write_tokens(rows, model, f"{tmp_path}/r")
    got = token_index(spark, f"{tmp_path}/r").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, -1, 5, 5, 5] and [r.start for r in got] == [0, 1, 2, 4, 6]
    write_tokens(rows.limit(0), model, f"{tmp_path}/e")
    assert token_index(spark, f"{tmp_path}/e").count() == 0


def test_jobs_cover_all_documents(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert document_token_counts(spark, small_dir).count() == n
    assert document_token_files(spark, small_dir).count() == n


def test_plain_words_skip_normalizing_and_keep_their_ids(tokenizer_dir, monkeypatch):
    model = read_tokenizer("word_bpe_49k.json", tokenizer_dir)
    rng = random.Random(6)
    letters = [chr(n) for n in range(0x250) if re.fullmatch(f"[{LATIN}]", chr(n))]
    words = [rng.choice(["", " ", "\n\n", "\xa0"]) + "".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(3_000)]
    words += [" " + letter for letter in letters] + ["The", " tion", "\nÉcole"]
    memory, encoded = PieceMemory(model, list), []
    whole = memory._encoded
    monkeypatch.setattr(memory, "_encoded", lambda pieces: encoded.extend(pieces) or whole(pieces))
    known = memory.learn([*words, " 12", "'s"])
    want = Tokenizer.from_str(model).encode_batch(words, add_special_tokens=False)
    assert [known[word] for word in words] == [e.ids for e in want]
    assert sorted(encoded) == [" 12", "'s"]


def test_ids_of_random_characters_equal_the_library(model):
    rng = random.Random(8)
    parts = [*" \n\t\r\x85\xa0\u3000\u2003\u200b|<>'.,-_9aAbKsStJ×÷éÉßİıŁȿΣσ中ンй", " ", " ", "\u030c", "\u0301", "\u212a", "😀", "'ll", "'S",
             "<|endoftext|>", "<|ENDOFTEXT|>", "the", "The"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(4_000)]
    want = Tokenizer.from_str(model).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode_texts(model, texts)] == [e.ids for e in want]


def test_words_that_differ_in_case_or_white_space_are_encoded_once(tokenizer_dir):
    model = read_tokenizer("word_bpe_49k.json", tokenizer_dir)
    id_memory.cache_clear()
    assert len(set(encode_texts(model, ["The cat", "the\n CAT", "\tTHE Cat "]))) == 1
    assert set(id_memory(model).newer) <= {"the", "cat", ""}
