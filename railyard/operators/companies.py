"""One row per company, from every column that names companies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The columns that name companies, each with the column of the company's number, if it has one.
ROLES = {"sender": "sender_okpo", "receiver": "receiver_okpo", "payer": None, "wagon_owner": None, "renter": None, "operator": None}

_SPACE = r"(?U)\s+"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def _mentions(table: DataFrame) -> DataFrame:
    """(`role`, `name`, `okpo`, `load_dttm`): each distinct mention of a company in `table`, with its newest time."""
    roles = [role for role in ROLES if role in table.columns]
    number = {role: _trimmed(F.col(ROLES[role])) if ROLES[role] else F.lit(None).cast("string") for role in roles}
    named = [F.struct(F.lit(role).alias("role"), F.col(role).alias("name"), number[role].alias("okpo")) for role in roles]
    mentioned = table.select(F.explode(F.array(*named)).alias("m"), "load_dttm").select("m.*", "load_dttm")
    okpo = F.regexp_replace("okpo", "^0+", "")
    return (
        mentioned.filter(F.col("name").isNotNull())
        .withColumn("okpo", F.when(okpo != "", okpo))
        .groupBy("role", "name", "okpo")
        .agg(F.max("load_dttm").alias("load_dttm"))
    )


def company_registry(tables: list[DataFrame]) -> DataFrame:
    """Each company in `tables` once: `okpo`, newest `name`, number of `spellings`, and `roles`.

    Mentions with the same number are one company, whatever their names. A mention without a
    number belongs to the company that uses its name, if there is exactly one; otherwise the
    mentions that share a name are a company of their own. Letter case and white space make no
    difference between names. Blank names are left out, and leading zeros of numbers don't count.
    """
    folded = F.lower(F.regexp_replace(_trimmed(F.col("name")), _SPACE, " "))
    mentions = reduce(DataFrame.unionByName, map(_mentions, tables)).withColumn("folded", folded).filter(F.col("folded") != "")
    numbers = mentions.groupBy(F.col("folded").alias("_name")).agg(F.min("okpo").alias("_first"), F.max("okpo").alias("_last"))
    only = numbers.filter(F.col("_first") == F.col("_last")).select("_name", "_first")
    known = mentions.join(only, F.col("folded") == F.col("_name"), "left").withColumn("okpo", F.coalesce("okpo", "_first"))
    return (
        known.groupBy("okpo", F.when(F.col("okpo").isNull(), F.col("folded")).alias("_unnumbered"))
        .agg(
            F.max(F.struct("load_dttm", "name"))["name"].alias("name"),
            F.count_distinct("name").alias("spellings"),
            F.array_sort(F.collect_set("role")).alias("roles"),
        )
        .drop("_unnumbered")
    )
