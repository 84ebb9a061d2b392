import pytest
from pyspark.sql import functions as F

from railyard.llm import line_dedup
from railyard.llm.line_dedup import dedup_lines, remove_repeated_lines

LICENCE = "Permission is hereby granted, free of charge"
TEXTS = [
    (1, f"first\n{LICENCE}\nshort line"),
    (2, f"  {LICENCE.upper()}\t\n{LICENCE}\nshort line"),
    (3, f"short line\n{LICENCE}\r\n{LICENCE}"),
    (4, "only in two documents, so it stays\nshort line"),
    (5, "only in two documents, so it stays"),
    (6, None),
    (7, ""),
    (8, "\n\n"),
    (9, "ééééééééééééééééééé"),  # 19 characters, more bytes
    (10, "ééééééééééééééééééé"),
    (11, "ééééééééééééééééééé"),
    (12, "long " * 30000),
]


def expected(rows, minimum=20):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc, text in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(line, []).append(doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < minimum or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        yield doc, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("filter_bits", [1 << 12, 1 << 24])
def test_lines_equal_brute_force(spark, filter_bits):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("n_lines", F.lit("own")).repartition(5)
    rows = [tuple(row) for row in dedup_lines(docs, filter_bits=filter_bits).collect()]
    assert sorted(rows) == sorted(expected(TEXTS))


@pytest.mark.parametrize("documents", [2_000, 100_000])
def test_few_lines_found_once_are_suspects(spark, documents):
    lines = F.expr("concat('a line that only document ', id, ' holds\n', 'a line that ten documents hold: ', id div 10)")
    docs = spark.range(documents).select(lines.cast("binary").alias("_text"))
    found = line_dedup._seen_again(docs, 20, line_dedup.FILTER_BITS)

    def suspects(form, numbers):
        keys = [key for n in numbers for key in line_dedup.line_keys(form.format(n).encode())]
        return found.may_hold(line_dedup._bits(keys, line_dedup.FILTER_BITS), line_dedup.FILTER_BITS).mean()

    assert suspects("a line that only document {} holds", range(documents)) < 0.02
    assert suspects("a line that ten documents hold: {}", range(documents // 10)) == 1
    assert found.packed.nbytes < 16 * documents


def test_table_equals_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [tuple(row) for row in dedup_lines(docs).collect()]
    wanted = sorted(expected([(row.doc_id, row.text) for row in docs.collect()]))
    assert sorted(rows) == wanted and any(row[3] for row in wanted)


def test_removal_keeps_columns_and_rows(spark):
    docs = spark.createDataFrame([*TEXTS, (None, LICENCE), (3, LICENCE)], "doc_id long, text string")
    kept = remove_repeated_lines(docs.withColumn("n_dropped", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "n_dropped"]
    texts = {(row.doc_id, row.text) for row in kept.collect() if row.doc_id in (None, 3, 6)}
    assert texts == {(3, LICENCE), (3, f"short line\n{LICENCE}\r\n{LICENCE}"), (6, None), (None, "")}
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_columns_with_clashing_names_stay(spark):
    line = "a line that three documents share"
    docs = spark.createDataFrame([(n, f"{line}\n{n}") for n in range(3)], "doc_id long, text string")
    docs = docs.withColumns({name: F.col("doc_id") * 10 for name in ("_doc", "__doc", "_Keys", "key")})
    kept = remove_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(row) for row in kept.collect()) == [
        (0, "0", 0, 0, 0, 0), (1, "1", *[10] * 4), (2, f"{line}\n2", *[20] * 4)
    ]
