import hashlib
import re

from railyard.llm.decontamination import covered_words, find_matches, remove_contaminated

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
DOCS = [
    (1, f"Before {PASSAGE.upper()} after", 0),
    (2, "one two three four five six seven eight nine zero ten eleven twelve", 0),
    (3, None, 0),
    (4, "", 0),
    (5, "a b c! d e", 0),
    (5, "a b c! d e", 0),
    (None, f"{PASSAGE} {PASSAGE}", None),
    (7, "word " * 5000 + PASSAGE, 0),
    (8, "élan vital, élan; " + PASSAGE.replace("six", "sïx"), 0),
]
ITEMS = [(10, PASSAGE), (10, PASSAGE), (2, "C d"), (3, None), (4, "..."), (None, "vital élan"), (5, "word " * 12)]


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, window=10):
    own, hit, items = tokens(text), set(), set()
    for item, passage in ITEMS:
        searched = tokens(passage)
        size = min(window, len(searched))
        for start in range(len(searched) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == searched[start : start + size]:
                    hit.update(range(at, at + size))
                    items.add("" if item is None else str(item))
    return len(own), len(hit), ",".join(sorted(items))


def tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, matches int")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


def summary(found):
    rows = found.select("doc_id", "n_words", covered_words(found.matches).alias("hit"), "matches.item_id").collect()
    return sorted((str(r[0]), r[1], r[2], ",".join(sorted(set(r[3])))) for r in rows)


def test_matches_equal_brute_force(spark):
    docs, items = tables(spark)
    wanted = sorted((str(doc), *expected(text)) for doc, text, _ in DOCS)
    assert summary(find_matches(docs, items)) == wanted
    assert summary(find_matches(docs, items, block_bytes=80)) == wanted


def test_longest_match_and_location(spark):
    docs, items = tables(spark)
    row = find_matches(docs.filter("doc_id = 1"), items).first()
    assert [tuple(m) for m in row.matches] == [(1, 12, "10")]


def test_removal_keeps_clean_rows_whole(spark):
    docs, items = tables(spark)
    for block_bytes in (1 << 20, 80):
        kept = remove_contaminated(docs, items, block_bytes=block_bytes)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert find_matches(docs.limit(0), items).count() == 0
    assert all(r.matches == [] for r in find_matches(docs, items.limit(0)).collect())


def test_random_texts_equal_brute_force(spark):
    def text(seed, size):
        return " ".join("abc"[hashlib.md5(f"{seed}-{i}".encode()).digest()[0] % 3] for i in range(size))

    global ITEMS
    kept, ITEMS = ITEMS, [(i, text(f"item{i}", 3 + 2 * i)) for i in range(8)]
    try:
        docs = [(i, text(f"doc{i}", 60), 0) for i in range(20)]
        found = find_matches(
            spark.createDataFrame(docs, "doc_id long, text string, matches int"),
            spark.createDataFrame(ITEMS, "item_id long, text string"),
            window=5,
        )
        assert summary(found) == sorted((str(doc), *expected(body, 5)) for doc, body, _ in docs)
    finally:
        ITEMS = kept
