import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from railyard.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, similar_fingerprints
from railyard.operators.graph import components


def plain_fingerprint(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        found = found.replace(blank, " ")
    words = [word for word in found.split(" ") if word]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values, radius):
    label = list(range(len(values)))
    for i, one in enumerate(values):
        for j in range(i):
            if (one ^ values[j]).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if part == old else part for part in label]
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "One two\tthree", "Été à\xa0la mer " * 9, "a b c d " * 20000])
def test_fingerprint_equals_its_definition(text):
    assert fingerprint((text or "").encode()) == plain_fingerprint(text)


@pytest.mark.parametrize(("radius", "shard_size"), [(3, 256), (3, 1), (1, 4)])
def test_links_find_every_component(spark, radius, shard_size):
    pick = random.Random(radius)
    centres = [pick.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    values = list(dict.fromkeys(
        centre ^ sum({1 << pick.randrange(64) for _ in range(pick.randrange(5))}) for centre in centres for _ in range(12)
    ))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), radius, shard_size)
    found = {row.v: row.component for row in components(links).collect()}
    groups = {}
    for value, part in zip(signed, plain_components(values, radius)):
        groups.setdefault(part, []).append(value)
    expected = {value: min(group) for group in groups.values() if len(group) > 1 for value in group}
    assert found == expected


def test_near_copies_share_the_smallest_id(spark):
    base = " ".join(f"word{i}" for i in range(3000))
    texts = [(9, base), (4, base + " end"), (7, base), (7, base), (1, "other words here"), (2, None), (3, " "), (None, base), (5, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("fingerprint", F.lit("own"))
    rows = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in rows) == sorted(
        [("9", 4), ("4", 4), ("7", 4), ("7", 4), ("1", 1), ("2", 2), ("3", 2), ("None", 4), ("5", 5)]
    )
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["1", "2", "4", "5"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_columns_with_clashing_names_stay(spark):
    docs = spark.createDataFrame([(1, "same text"), (2, "same text"), (3, "other")], "doc_id long, text string")
    docs = docs.withColumns({name: F.col("doc_id") * 10 for name in ("_key", "_COPY", "print", "part")})
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(row) for row in kept.collect()) == [(1, "same text", *[10] * 4), (3, "other", *[30] * 4)]


def test_one_row_stays_of_copies_with_equal_or_missing_ids(spark):
    base = " ".join(f"word{i}" for i in range(3000))
    texts = [(4, base), (4, base), (4, base + " end"), (None, base), (None, "no id"), (None, "no id"), (6, "alone")]
    kept = keep_one_of_each(spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).collect()
    assert sorted((str(row.doc_id), row.text[:5]) for row in kept) == [("4", "word0"), ("6", "alone"), ("None", "no id")]
