"""Token counts from a digest cache.

The cache is a Parquet table that maps (tokenizer digest, digest of the normalised text)
to a token count. Only texts whose digest it lacks are encoded, each distinct one once,
and their counts are appended. A new tokenizer version has another digest and so never
meets old counts.

Copies are dropped inside every task before texts are shuffled, so a text that makes up
a large part of the corpus arrives once per task, not once per copy.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from railyard.llm.texts import text_bytes, text_groups, tokenizer_file
from railyard.session import read_table, scratch_path

TOKEN_LIMIT = 2048
TABLE_WORDS = 1 << 19  # distinct words whose counts a task remembers before it starts anew

ENCODE_WORDS = 20_000  # words handed to the tokenizer at a time

_CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
_SPACES = r"[ \t\n\x0B\f\r]{2,}|[\t\n\x0B\f\r]"


def drops_spaces(config: dict) -> bool:
    """Whether a tokenizer's tokens come from between white space, so that words can be counted apart."""
    steps = config.get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    pattern = first.get("pattern", {}).get("Regex", " ")
    rest = re.sub(r"\[\^\\s[^]]*]", "", pattern)  # classes that exclude white space
    return (
        first.get("type") == "Split"
        and first.get("behavior") == "Removed"
        and first.get("invert") is True
        and not re.search(r"\\[sSWDPX]|\.|\s|\[\^", rest)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"] or re.search(r"\s", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


class Counter:
    """Counts tokens with a `.json` (tokenizers) or `.model` (sentencepiece) vocabulary.

    A `.json` tokenizer that drops white space counts each distinct word once and adds
    the counts up; every other tokenizer counts whole texts.
    """

    def __init__(self, vocabulary: bytes, suffix: str):
        self.words: dict[bytes, int] = {}
        if suffix == ".model":
            self.processor = SentencePieceProcessor(model_proto=vocabulary)
            self.count = self._pieces
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.count = self._by_word if drops_spaces(json.loads(vocabulary)) else self._whole

    def _pieces(self, texts: list[bytes]) -> list[int]:
        return [len(self.processor.encode(text.decode("utf-8", "replace"))) for text in texts]

    def _whole(self, texts: list[bytes]) -> list[int]:
        decoded = [text.decode("utf-8", "replace") for text in texts]
        return [len(tokens) for tokens in self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)]

    def _by_word(self, texts: list[bytes]) -> list[int]:
        split = [text.split() for text in texts]
        found = set().union(*split)
        missing = list(found - self.words.keys())
        if len(self.words) + len(missing) > TABLE_WORDS:
            self.words.clear()
            missing = list(found)
        for start in range(0, len(missing), ENCODE_WORDS):
            part = missing[start : start + ENCODE_WORDS]
            self.words.update(zip(part, self._whole(part)))
        return [sum(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes, suffix: str) -> Counter:
    return Counter(vocabulary, suffix)


def single_spaces(text: Column) -> Column:
    """Runs of white space as one space, for tokenizers that drop white space anyway."""
    return F.regexp_replace(text, _SPACES, " ")


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of every digest in a task."""
    seen: set[bytes] = set()
    for batch in batches:
        fresh = []
        for digest in batch.column(0).to_pylist():
            fresh.append(digest not in seen)
            seen.add(digest)
        yield batch.filter(pa.array(fresh, pa.bool_()))


def _stored_counts(spark: SparkSession, cache_path: str, tokenizer: str) -> DataFrame:
    """(digest, n_tokens) of one tokenizer version; empty before the first count."""
    try:
        cache = spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], _CACHE_SCHEMA)
    return cache.filter(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    cache_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = F.coalesce,
) -> DataFrame:
    """Per row of `docs`: `id_col`, `n_bytes` of the text and `n_tokens` without added special tokens.

    `normalise` maps texts with the same number of tokens to one form; as given, only
    equal texts share a count. A missing text counts as an empty one, repeated rows are
    each answered, and an empty table leaves the cache as it is. Two jobs may append to
    one cache at a time: equal digests carry equal counts.
    """
    spark = docs.sparkSession
    vocabulary = Path(vocabulary_path).read_bytes()
    tokenizer = hashlib.sha256(vocabulary).hexdigest()
    shared = spark.sparkContext.broadcast((vocabulary, Path(vocabulary_path).suffix))

    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(normalise(text).cast("binary"), 256))
    texts = docs.select(digest.alias("digest"), text.cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*shared.value)
        for batch in _first_of_each(batches):
            counts = []
            for part in text_groups(text_bytes(batch, "text")):
                counts += counter.count(part)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    misses = (
        texts.mapInArrow(_first_of_each, texts.schema)
        .join(_stored_counts(spark, cache_path, tokenizer), "digest", "left_anti")
        .repartition("digest")
    )
    counted = misses.mapInArrow(count, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(tokenizer))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache_path)

    keyed = docs.select(F.col(id_col), digest.alias("_digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    stored = _stored_counts(spark, cache_path, tokenizer)
    return keyed.join(stored, F.col("_digest") == F.col("digest")).select(id_col, "n_bytes", "n_tokens")


def _same_count(vocabulary_path: str) -> Callable[[Column], Column]:
    """The widest normal form under which texts surely have the same number of tokens."""
    path = Path(vocabulary_path)
    return single_spaces if path.suffix != ".model" and drops_spaces(json.loads(path.read_bytes())) else F.coalesce


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds TOKEN_LIMIT tokens."""
    vocabulary_path = vocabulary_path or tokenizer_file("word_bpe_49k.json")
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        vocabulary_path,
        scratch_path(spark, "token-counts"),
        normalise=_same_count(vocabulary_path),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
