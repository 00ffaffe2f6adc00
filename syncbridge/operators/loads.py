"""Storefront load requests: validation, typed parsing and natural-key upserts.

A ``customer`` request is one JSON object; a ``products`` or ``orders``
request is a JSON array of objects. Members are matched to the columns of the
target buffer table by exact name; other members are ignored, and missing
members or JSON null give NULL. Values convert by the column's type:

* string: a JSON string, or the text of a number or boolean;
* int / bigint: a number or numeric string with an integral value;
* decimal: a number or numeric string, rounded half away from zero;
* timestamp: ISO-8601 text with an offset;
* boolean: a JSON boolean;
* array and struct: a JSON array or object whose items convert in turn.

A request with a value that does not convert is refused whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncbridge.functions import jsonx as J
from syncbridge.operators.ordering import rank
from syncbridge.spec import BufferSpec

_INTEGRAL = "decimal(38,18)"


def convert(v: Column, dtype: T.DataType) -> Column:
    """The value of JSON ``v`` as ``dtype``; NULL when absent, null, or not convertible.

    Arrays and structs are strict: one item that is present but does not
    convert makes the whole value NULL, so "present and NULL" always means
    "does not convert".
    """
    k = J.kind(v)
    if isinstance(dtype, T.StringType):
        return (F.when(k == "string", F.variant_get(v, "$", "string"))
                .when(k.isin("number", "boolean"), F.to_json(v)))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        text = F.variant_get(v, "$", "string")
        exact = F.coalesce(F.when(k == "number", F.try_variant_get(v, "$", _INTEGRAL)),
                           F.when((k == "string") & text.rlike(J.DECIMAL_TEXT), F.trim(text).try_cast(_INTEGRAL)))
        return F.when(exact == F.floor(exact), exact.try_cast(dtype.simpleString()))
    if isinstance(dtype, T.DecimalType):
        return J.rounded_decimal(v, dtype.precision, dtype.scale)
    if isinstance(dtype, T.TimestampType):
        return J.instant_text(v)
    if isinstance(dtype, T.BooleanType):
        return F.when(k == "boolean", F.variant_get(v, "$", "boolean"))
    if isinstance(dtype, T.ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        converted = F.transform(items, lambda e: convert(e, dtype.elementType))
        any_bad = F.exists(F.arrays_zip(items.alias("i"), converted.alias("c")),
                           lambda z: J.present(z["i"]) & z["c"].isNull())
        return F.when((k == "array") & ~any_bad, converted)
    if isinstance(dtype, T.StructType):
        fields = [(f.name, J.field(v, f.name), f.dataType) for f in dtype.fields]
        values = [convert(m, t) for _n, m, t in fields]
        any_bad = F.lit(False)
        for (_n, m, _t), c in zip(fields, values):
            any_bad = any_bad | (J.present(m) & c.isNull())
        return F.when((k == "object") & ~any_bad, F.struct(*[c.alias(n) for (n, _m, _t), c in zip(fields, values)]))
    raise TypeError(f"unsupported column type {dtype}")


def convert_element(element: Column, schema: T.StructType) -> Column:
    """One JSON object as a struct of the table's columns plus ``_bad``:
    whether some member named like a column is present but does not convert."""
    members = [(f.name, J.field(element, f.name), f.dataType) for f in schema.fields]
    values = [convert(m, t) for _n, m, t in members]
    bad = F.lit(False)
    for (_n, m, _t), c in zip(members, values):
        bad = bad | (J.present(m) & c.isNull())
    return F.struct(*[c.alias(n) for (n, _m, _t), c in zip(members, values)], bad.alias("_bad"))


def validate(requests: DataFrame, spec: BufferSpec, schema: T.StructType) -> DataFrame:
    """Check requests for one entity; adds ``reason``, ``accepted`` and ``_rows``
    (the converted elements, one struct per element).

    Reasons: ``not_json``, ``wrong_shape``, ``bad_value``, ``duplicate_key``
    (two elements of one array with the same non-NULL natural key). Each
    element is converted once; the checks and the parsed rows share it.
    """
    parsed = requests.withColumn("_v", J.parse(F.col("body")))
    v = F.col("_v")
    if spec.entity == "customer":
        shaped = parsed.withColumn("_elements", F.when(J.kind(v) == "object", F.array(v)))
    else:
        arr = J.as_array(v)
        shaped = parsed.withColumn("_elements", F.when(~F.exists(arr, lambda e: J.kind(e) != "object"), arr))
    rows = shaped.withColumn("_rows", F.transform("_elements", lambda e: convert_element(e, schema)))
    a, b = spec.natural_key
    keys = F.filter(F.transform("_rows", lambda r: F.struct(r[a].alias(a), r[b].alias(b))),
                    lambda k: k[a].isNotNull() & k[b].isNotNull())
    reason = (F.when(v.isNull(), F.lit("not_json"))
              .when(F.col("_elements").isNull(), F.lit("wrong_shape"))
              .when(F.exists("_rows", lambda r: r["_bad"]), F.lit("bad_value")))
    if spec.entity != "customer":
        reason = reason.when(F.size(F.array_distinct(keys)) < F.size(keys), F.lit("duplicate_key"))
    out = rows.withColumn("reason", reason).drop("_v", "_elements")
    return out.withColumn("accepted", F.col("reason").isNull())


def parse_rows(checked: DataFrame, schema: T.StructType) -> DataFrame:
    """One typed row per element of every accepted request: batch_seq, pos, columns."""
    exploded = checked.select("batch_seq", F.posexplode(F.when(F.col("accepted"), F.col("_rows"))).alias("pos", "_r"))
    return exploded.select("batch_seq", F.col("pos").cast("int").alias("pos"),
                           *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])


def _key_present(spec: BufferSpec) -> Column:
    return F.col(spec.natural_key[0]).isNotNull() & F.col(spec.natural_key[1]).isNotNull()


def upsert(table: DataFrame, loads: DataFrame, spec: BufferSpec) -> DataFrame:
    """Apply parsed loads in ``batch_seq`` order; the last load of a key wins.

    A loaded row overwrites every column but ``heroku_id`` of every existing row
    with the same natural key (plain equality: NULL never conflicts). A key no
    row holds gets one new row; every load with a NULL key part gets its own.
    New rows take ids above the table's largest, in (batch_seq, pos) order.
    Adds ``_load_seq``: the request that last wrote the row (NULL if none).
    """
    columns = table.columns
    payload = [c for c in columns if c != "heroku_id" and c not in spec.natural_key]
    keyed = loads.where(_key_present(spec))
    last = keyed.groupBy(*spec.natural_key).agg(
        F.max_by(F.struct("batch_seq", "pos", *payload), F.struct("batch_seq", "pos")).alias("_last"))
    joined = table.join(last, list(spec.natural_key), "left")
    hit = F.col("_last").isNotNull()
    updated = joined.select(
        *[F.col(c) if c == "heroku_id" or c in spec.natural_key
          else F.when(hit, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in columns],
        F.col("_last.batch_seq").alias("_load_seq"))
    existing_keys = table.where(_key_present(spec)).select(*spec.natural_key).distinct()
    new_keyed = last.join(existing_keys, list(spec.natural_key), "left_anti") \
        .select(*spec.natural_key, "_last.*")
    new_unkeyed = loads.where(~_key_present(spec)).select(*spec.natural_key, "batch_seq", "pos", *payload)
    fresh = new_keyed.unionByName(new_unkeyed)
    top = table.agg(F.max("heroku_id").alias("m")).first()["m"] or 0
    placed = rank(fresh, [F.col("batch_seq"), F.col("pos")], "_n")
    inserted = placed.select(*[(F.lit(top) + F.col("_n")).alias("heroku_id") if c == "heroku_id" else F.col(c)
                               for c in columns], F.col("batch_seq").alias("_load_seq"))
    return updated.unionByName(inserted)


def outcomes(table: DataFrame, loads: DataFrame, spec: BufferSpec) -> DataFrame:
    """Per accepted request: rows loaded, inserted (no conflict) and overwritten."""
    existing = table.where(_key_present(spec)).groupBy(*spec.natural_key) \
        .agg(F.count(F.lit(1)).alias("_n_existing"))
    first = loads.where(_key_present(spec)).groupBy(*spec.natural_key) \
        .agg(F.min("batch_seq").alias("_first_seq"))
    rows = loads.join(existing, list(spec.natural_key), "left").join(first, list(spec.natural_key), "left")
    n_existing = F.coalesce(F.col("_n_existing"), F.lit(0))
    keyed = _key_present(spec)
    is_first = F.col("batch_seq") == F.col("_first_seq")
    inserted = F.when(~keyed | ((n_existing == 0) & is_first), 1).otherwise(0)
    overwritten = F.when(~keyed, 0).when(n_existing > 0, n_existing).when(is_first, 0).otherwise(1)
    return rows.groupBy("batch_seq").agg(
        F.count(F.lit(1)).alias("n_loaded"), F.sum(inserted).cast("long").alias("n_inserted"),
        F.sum(overwritten).cast("long").alias("n_overwritten"))
