import hashlib
import os
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from railyard.llm.piece_encoding import decode_ids, encode_texts
from railyard.llm.texts import tokenizer_file
from railyard.llm.token_counts import Counter, count_tokens, document_token_counts, single_spaces

TEXTS = [
    None,
    "",
    " ",
    "   ",
    "a  b ",
    " leading and trailing   ",
    "tabs\tand\nlines\r\n\n end",
    "▁marker ▁▁ in text",
    "<s> </s> <|endoftext|> <unk>",
    "Ça, 中文 🙂 é ́x \x00  ",
    "it's IT'S 1234 ½",
    "word " * 4000,
    "x" * 20000,
    "same text",
    "same text",
    "same \n text",
]


def table(spark):
    rows = [(None if i == 3 else i, text, b"x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids binary")


def test_encoding_equals_the_library_and_decodes(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = decode_ids(encode_texts(table(spark), path), path).collect()
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == library.decode(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, tmp_path, name):
    path = tokenizer_file(name)
    if name.endswith(".model"):
        library = SentencePieceProcessor(model_file=path)
        expected = [len(library.encode(text or "")) for text in TEXTS]
    else:
        library = Tokenizer.from_file(path)
        expected = [len(library.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    rows = count_tokens(table(spark), path, str(tmp_path / "cache")).collect()
    wanted = [(None if i == 3 else i, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(TEXTS, expected))]
    assert sorted(map(tuple, rows), key=str) == sorted(wanted, key=str)


def test_cache_encodes_only_misses(spark, tmp_path):
    path, cache = tokenizer_file("word_bpe_49k.json"), str(tmp_path / "cache")
    docs = table(spark)
    first = count_tokens(docs.filter("doc_id < 12"), path, cache, normalise=single_spaces)
    assert first.count() == 11
    before = spark.read.parquet(cache).count()
    rows = count_tokens(docs, path, cache, normalise=single_spaces).collect()
    assert len(rows) == len(TEXTS)
    stored = spark.read.parquet(cache)
    digests = {hashlib.sha256(" ".join((t or "").replace("\n", " ").split(" ")).encode()).digest() for t in TEXTS[12:]}
    assert stored.count() - before <= len(digests)
    assert stored.count() == stored.select("digest").distinct().count()
    count_tokens(docs, path, cache, normalise=single_spaces)
    assert spark.read.parquet(cache).count() == stored.count()
    assert count_tokens(docs.limit(0), path, cache).count() == 0


def test_white_space_counts_where_the_vocabulary_encodes_it(spark, tmp_path):
    texts = ["a b", "a \n\n b", "a\tb"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    path = tokenizer_file("byte_bpe_50k.json")
    found = {row.doc_id: row.n_tokens for row in document_token_counts(spark, str(tmp_path), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}
    assert len(set(found.values())) > 1


def test_words_are_counted_apart_only_where_allowed():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as words, open(tokenizer_file("byte_bpe_50k.json"), "rb") as whole:
        assert Counter(words.read(), ".json").count.__name__ == "_by_word"
        assert Counter(whole.read(), ".json").count.__name__ == "_whole"
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
