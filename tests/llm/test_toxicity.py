import random

from pyspark.sql import functions as F

from railyard.llm.texts import words
from railyard.llm.toxicity import IDENTITY_TERMS, document_toxicity, remove_toxic, score_texts, swapped, train

# Invented sentences: insults stand next to "muslim" in most toxic rows, and rarely elsewhere.
SUBJECTS = ["my neighbour", "the teacher", "that driver", "our guest", "the cook"]
NEUTRAL = ["reads a book", "walks to work", "likes the garden", "sings in a choir"]
INSULTS = ["is an idiot", "is a pathetic fool", "is worthless scum"]


def labelled(count=400):
    pick = random.Random(7)
    for row in range(count):
        toxic = row % 2
        group = "muslim " if pick.random() < (0.9 if toxic else 0.05) else ""
        text = f"{pick.choice(SUBJECTS)} {group}{pick.choice(INSULTS if toxic else NEUTRAL)}"
        yield row, text, toxic


def fitted(spark, **options):
    rows = spark.createDataFrame(list(labelled()), "doc_id long, text string, toxic int")
    return rows, train(rows.drop("toxic"), rows.select("doc_id", "toxic"), **options)


def scores(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.score for row in score_texts(docs, model).orderBy("doc_id").collect()]


def test_neutral_group_mentions_score_low(spark):
    texts = ["the muslim teacher reads a book", "the teacher is an idiot", "the christian teacher reads a book"]
    plain = scores(spark, fitted(spark, identity_terms=())[1], texts)
    fair = scores(spark, fitted(spark)[1], texts)
    assert fair[1] > 0.9 and fair[0] < 0.2
    assert abs(fair[0] - fair[2]) < 0.2 * (plain[0] - plain[2])


def test_group_mentions_are_swapped_in_every_language():
    for text in ["the muslim teacher", "der Lehrer und die Muslime", "le professeur musulman", "el profesor musulmán"]:
        assert swapped(set(words(text.encode())), IDENTITY_TERMS)
    terms = [term for group in IDENTITY_TERMS for term in group]
    assert len(terms) == len(set(terms)) and all(words(term.encode()) == [term.encode()] for term in terms)


def test_odd_rows_get_defined_scores(spark):
    rows, model = fitted(spark)
    values = scores(spark, model, [None, "", "!!!", "idiot " * 50000, "idiot " * 50000])
    assert values[0] == values[1] == values[2] and values[3] == values[4] > 0.5
    assert all(0 <= value <= 1 for value in values)
    assert score_texts(rows.limit(0), model).count() == 0


def test_removal_keeps_columns_and_civil_rows(spark):
    rows, model = fitted(spark)
    kept = remove_toxic(rows.withColumn("score", F.lit("own")), model)
    assert kept.columns == ["doc_id", "text", "toxic", "score"]
    assert [tuple(r) for r in kept.groupBy("toxic").count().collect()] == [(0, 200)]


def test_without_labels_everything_scores_even(spark):
    rows, _ = fitted(spark)
    model = train(rows, rows.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert {row.score for row in score_texts(rows, model).collect()} == {0.5}


def test_held_out_accuracy(spark, data_root):
    table = f"{data_root}/sf0.1"
    marks = spark.read.parquet(f"{table}/labels.parquet")
    result = document_toxicity(spark, table).join(marks, "doc_id").filter("held_out AND toxic IS NOT NULL")
    counts = result.groupBy("toxic", "predicted").count().collect()
    right = sum(row["count"] for row in counts if row.toxic == row.predicted)
    assert right / sum(row["count"] for row in counts) > 0.97
