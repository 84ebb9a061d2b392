"""Star-schema operators: dimension upserts, id resolution, fact survivor, fact upsert, star join, datamart merge.

Large inputs (landing rows, fact) only meet small ones through joins on keys; every
"one row per key" step is an aggregate with map-side combining (see `latest_per_key`).
Dimensions are reduced to one id per lookup tuple before they meet the rows, so a lookup
never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard import model
from railyard.model import DimensionSpec
from railyard.operators.dedup import latest_per_key
from railyard.operators.upsert import classify_against, is_newer, numbered_rows, prefixed, same, updated_rows, upsert
from railyard.session import stored


def dimension_source(landing: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Newest landing row per natural key: greatest load_dttm, file name, then attributes (NULL lowest)."""
    order = ["load_dttm", "source_file_name", *spec.attributes]
    return latest_per_key(landing.select(*spec.columns, *model.LINEAGE_COLUMNS), spec.key, order)


def upsert_dimension(target: DataFrame, landing: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension after this load: newer attributes overwrite, new keys get new ids.

    The newest row per key is stored, because both steps need it and landed rows are many.
    """
    source = stored(dimension_source(landing, spec))
    update = spec.attributes + model.LINEAGE_COLUMNS
    return upsert(target.select(*spec.table_columns), source, spec.key, update, spec.id_col)


def _unique(columns: list[str]) -> list[str]:
    return list(dict.fromkeys(columns))


def _lookup_keys(spec: DimensionSpec) -> dict[str, Column]:
    """Short keys by which rows find `spec`'s dimension: the whole natural key's, then that of the lookup columns.

    A key is a digest of its columns, each with its length, and takes NULL for a value like any other.
    """
    lookup = _unique(spec.lookup_null_safe + spec.lookup_plain)
    whole = _unique(lookup + spec.key)
    cells = {c: f"coalesce(concat(octet_length(string({c})), ':', string({c})), '-')" for c in whole}
    return {
        f"_{spec.id_col}_{number}": F.expr(f"left(sha2(concat({', '.join(cells[c] for c in columns)}), 256), 32)")
        for number, columns in enumerate([whole] if set(whole) == set(lookup) else [whole, lookup])
    }


def attach_id(rows: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """`rows` plus the id of `spec`'s dimension, NULL where nothing matches; see `attach_ids`."""
    return attach_ids(rows, {spec.name: dim})


def attach_ids(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """`rows` plus the id of each given dimension (wagon_id, sender_id, consignee_id, cargo_id), NULL where nothing matches.

    Lookup columns compare plainly (NULL never matches) or null-safely as the spec says.
    A dimension row whose whole natural key matches null-safely wins; then the lowest id does.
    All rows get their short keys before the first join, so that no text has to move with them.
    """
    specs = [(spec, _lookup_keys(spec)) for spec in model.DIMENSIONS if spec.name in dims]
    rows = rows.withColumns({name: key for _, keys in specs for name, key in keys.items()})
    for spec, keys in specs:
        dim = dims[spec.name].dropna(subset=spec.lookup_plain)
        for name, key in keys.items():
            ids = dim.groupBy(key.alias("_key")).agg(F.min(spec.id_col).alias("_id"))
            rows = rows.join(ids, F.col(name) == F.col("_key"), "left").drop(name, "_key").withColumnRenamed("_id", name)
        rows = rows.withColumn(spec.id_col, F.coalesce(*keys)).drop(*keys)
    return rows


def row_order(columns: list[str]) -> Column:
    """A value that orders rows by `columns`, NULL highest, as the numbering of landing rows does."""
    return F.expr("struct(" + ", ".join(f"{c} IS NULL AS _n_{c}, {c}" for c in columns) + ")")


def _survivor_order(last: Column | None) -> list[Column]:
    return [F.col("sender_id").isNotNull(), F.col("load_dttm"), F.col("stg_id") if last is None else last]


def fact_survivors(resolved: DataFrame, last: Column | None = None) -> DataFrame:
    """One row per shipment key: resolved sender first, then newest load_dttm, then greatest stg_id or `last`.

    Of the other columns, only the fact's and `stg_id` go along.
    """
    keep = [c for c in resolved.columns if c in model.FACT_COLUMNS or c == "stg_id"]
    return latest_per_key(resolved, model.FACT_KEY, _survivor_order(last), keep)


def classified_survivors(resolved: DataFrame, fact: DataFrame, keep: list[str] = model.FACT_COLUMNS, last: Column | None = None) -> DataFrame:
    """`fact_survivors` with `action` and `target_rows` as `classify_fact` gives them, and of other columns those in `keep`.

    Landed rows and the fact's keys are grouped together, so survivors need not move again to meet the fact.
    """
    keep = [c for c in resolved.columns if c in keep and c not in model.FACT_KEY]
    order = [value.alias(f"_o{n}") for n, value in enumerate(_survivor_order(last))]
    landed = resolved.select(*model.FACT_KEY, F.struct(*order, *keep).alias("_best"))
    held = fact.select(*model.FACT_KEY, F.lit(True).alias("_held"), F.col("load_dttm").alias("_held_dttm"))
    grouped = landed.unionByName(held, allowMissingColumns=True).groupBy(*model.FACT_KEY)
    found = grouped.agg(F.max("_best").alias("_best"), F.count("_held").alias("target_rows"), F.min("_held_dttm").alias("_oldest"))
    action = F.when(F.col("target_rows") == 0, "insert").when(is_newer(F.col("_oldest"), F.col("_best._o1")), "update").otherwise("stale")
    return found.filter("_best IS NOT NULL").select(*model.FACT_KEY, *[f"_best.{c}" for c in keep], action.alias("action"), "target_rows")


def fact_source(survivors: DataFrame) -> DataFrame:
    """Survivor rows shaped as fact rows (no shipment_id yet)."""
    return survivors.select(*[c for c in model.FACT_COLUMNS if c != "shipment_id"])


def classify_fact(survivors: DataFrame, fact: DataFrame) -> DataFrame:
    return classify_against(survivors, fact, model.FACT_KEY)


def upsert_fact(fact: DataFrame, survivors: DataFrame, first_new_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The fact's rows after the upsert, and apart from them the new shipments, stored in the order of their dates.

    Survivors that are not classified yet are compared with the fact first.
    """
    fact = fact.select(*model.FACT_COLUMNS)
    if "action" not in survivors.columns:
        survivors = classify_fact(survivors, fact)
    newer, new = (fact_source(survivors.filter(F.col("action") == action)) for action in ("update", "insert"))
    return (
        updated_rows(fact, newer, model.FACT_KEY, model.FACT_UPDATE_COLUMNS),
        numbered_rows(fact, new, model.FACT_KEY, "shipment_id", first_new_id),
    )


def latest_shipments(fact: DataFrame, wanted: list[str] = model.DATAMART_COLUMNS) -> DataFrame:
    """The latest fact row per shipment key, with what datamart rows of the `wanted` columns need.

    Latest is the greatest load_dttm, then the lowest shipment_id, which becomes the datamart id.
    """
    own = [c for c in wanted if c in model.DATAMART_FACT_COLUMNS]
    ids = [spec.id_col for spec, block in model.DATAMART_BLOCKS if set(block) & set(wanted)]
    needed = _unique([*model.FACT_KEY, "load_dttm", "shipment_id", *own, *ids])
    order = [F.col("load_dttm"), -F.col("shipment_id")]
    keep = [c for c in needed if c in own or c in ids or (c == "shipment_id" and "id" in wanted)]
    return latest_per_key(fact.select(*needed), model.FACT_KEY, order, keep=keep).withColumnRenamed("shipment_id", "id")


def touched_shipments(fact: DataFrame, survivors: DataFrame, first_new_id: int) -> DataFrame:
    """`latest_shipments` of the survivors' keys, in a fact that took them in with new ids from `first_new_id` on.

    New shipments are alone with their key, so only earlier ones are looked up and compared.
    """
    new = F.coalesce(F.col("shipment_id") >= first_new_id, F.lit(False))
    known = survivors.filter("action <> 'insert'") if "action" in survivors.columns else survivors
    keys = prefixed(known.select(*model.FACT_KEY), "_k_")
    earlier = latest_shipments(fact.filter(~new).join(keys, same(model.FACT_KEY, "_k_"), "left_semi"))
    return earlier.unionByName(fact.filter(new).withColumnRenamed("shipment_id", "id").select(*earlier.columns))


def describe(shipments: DataFrame, dims: dict[str, DataFrame], wanted: list[str]) -> DataFrame:
    """The `wanted` columns of shipments and of the dimension rows that they refer to by id (left joins)."""
    for spec, block in model.DATAMART_BLOCKS:
        block = [c for c in wanted if c in block]
        if block:
            dim = dims[spec.name].select(F.col(spec.id_col).alias("_j"), *block)
            shipments = shipments.join(dim, F.col(spec.id_col) == F.col("_j"), "left").drop("_j")
    return shipments.select(*wanted)


def star_join(fact: DataFrame, dims: dict[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Datamart rows: the latest fact row per shipment key, joined to the dimensions by id.

    Only `columns` are built (default: all), so a report reads the fact columns and
    dimensions that it needs.
    """
    wanted = columns or model.DATAMART_COLUMNS
    return describe(latest_shipments(fact, wanted), dims, wanted)


def datamart_changes(mart: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows of `fresh` (one per key) that the datamart lacks or holds with a strictly older load_dttm.

    The latter take over the datamart's id, and `replaces` is true for them. `fresh` may lack the dimensions' columns.
    """
    known = prefixed(mart.select("id", *model.FACT_KEY, "load_dttm", F.lit(True).alias("known")), "_k_")
    joined = fresh.join(known, same(model.FACT_KEY, "_k_"), "left").filter("_k_known IS NULL OR _k_load_dttm < load_dttm")
    columns = ["if(_k_known, _k_id, id) AS id" if c == "id" else c for c in fresh.columns]
    return joined.selectExpr(*columns, "_k_known IS NOT NULL AS replaces")


def datamart_rest(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """The datamart rows that `changes` do not replace."""
    newer = prefixed(changes.filter("replaces").select(*model.FACT_KEY, "load_dttm"), "_s_")
    replaced = same(model.FACT_KEY, "_s_") & (F.col("load_dttm") < F.col("_s_load_dttm"))
    return mart.select(*model.DATAMART_COLUMNS).join(newer, replaced, "left_anti")


def merge_datamart(mart: DataFrame, fresh: DataFrame) -> DataFrame:
    """Datamart after merging `fresh` star-join rows (one per key).

    Absent keys are inserted with their own id; a row whose load_dttm is strictly older
    is replaced in every column but id; anything else is kept as it was.
    """
    changes = datamart_changes(mart, fresh.select(*model.DATAMART_COLUMNS))
    return datamart_rest(mart, changes).unionByName(changes.drop("replaces"))


def month_of(c: Column) -> Column:
    """Partition label of a date: 'yyyy-MM', NULL for a NULL date."""
    return F.date_format(c, "yyyy-MM")
