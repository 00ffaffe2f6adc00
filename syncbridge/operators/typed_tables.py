"""The mirror published as one typed table per entity, with a column per CRM field.

A field's type is the narrowest that suits all its values: ``boolean``,
``number`` (doubles; text that spells a number counts if some value is a JSON number), ``date``,
``string`` or ``json`` (any values, as JSON text). Absent members and JSON null
are NULL. Each column carries the field's name and type as metadata, since a
column is renamed where its name would differ from another's in case only.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncbridge.functions import jsonx as J
from syncbridge.operators.mirror import KEY, members
from syncbridge.session import checkpoint_root
from syncbridge.sources.tables import read_table, table_path, write_snapshot

# Members with columns of their own, and one that only describes the record.
ENVELOPE_MEMBERS = ("Id", "CreatedDate", "LastModifiedDate", "IsDeleted", "attributes")
ENVELOPE_COLUMNS = ("id", "created_date", "last_modified_date", "is_deleted")

JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def field_types(records: DataFrame) -> DataFrame:
    """``entity``, ``field`` and ``type`` from records with their ``members`` as a map."""
    values = records.select("entity", F.explode("members").alias("field", "_v")) \
        .where(~F.col("field").isin(*ENVELOPE_MEMBERS)) \
        .withColumn("_kind", F.when(J.present(F.col("_v")), J.kind(F.col("_v")))) \
        .withColumn("_text", F.when(F.col("_kind") == "string", F.variant_get("_v", "$", "string")))
    text = F.col("_text")

    def all_are(condition: Column) -> Column:
        return F.bool_and(F.when(F.col("_kind").isNotNull(), F.coalesce(condition, F.lit(False))))

    number = F.col("_kind") == "number"
    kind = (F.when(F.count("_kind") == 0, "string")
            .when(all_are(F.col("_kind") == "boolean"), "boolean")
            .when(all_are(number | text.rlike(JSON_NUMBER)) & F.bool_or(number), "number")
            .when(all_are(text.rlike(ISO_DATE) & text.try_cast("date").isNotNull()), "date")
            .when(all_are(text.isNotNull()), "string").otherwise("json"))
    return values.groupBy("entity", "field").agg(kind.alias("type"))


def _typed(value: Column, kind: str) -> Column:
    if kind == "json":
        typed = J.json_text(value)
    elif kind == "number":
        typed = F.try_variant_get(value, "$", "double")
    elif kind == "boolean":
        typed = F.try_variant_get(value, "$", "boolean")
    else:
        text = F.try_variant_get(value, "$", "string")
        typed = text.try_cast("date") if kind == "date" else text
    return F.when(J.present(value), typed)


def write_typed_tables(mirror: DataFrame, folder: str) -> list[str]:
    """Write a table per entity to ``folder`` and return the entities.

    The names of the fields are read into the driver: they are columns of a table, and few.
    """
    checkpoint_root(mirror.sparkSession)
    records = mirror.select(*KEY, "created_date", "last_modified_date", "is_deleted",
                            members(J.parse(F.col("properties"))).alias("members")).checkpoint(eager=True)
    fields = defaultdict(list)
    for row in field_types(records).orderBy("entity", "field").collect():
        fields[row["entity"]].append((row["field"], row["type"]))
    entities = sorted(row["entity"] for row in records.select("entity").distinct().collect())
    for entity in entities:
        columns, used = [], set(ENVELOPE_COLUMNS)
        for field, kind in fields[entity]:
            name = field
            while name.lower() in used:
                name += "_"
            used.add(name.lower())
            value = F.try_element_at("members", F.lit(field))
            columns.append(_typed(value, kind).alias(name, metadata={"field": field, "type": kind}))
        write_snapshot(records.where(F.col("entity") == entity).select(*ENVELOPE_COLUMNS, *columns), table_path(folder, entity))
    return entities


def column_figures(spark: SparkSession, folder: str, entities: list[str]) -> DataFrame:
    """Per entity and field of written tables: type, values, and distinct values (NULL for ``json``)."""
    figures = spark.createDataFrame([], "entity string, field string, type string, value string")
    for entity in entities:
        table = read_table(spark, folder, entity)
        cells = []
        for column in table.schema:
            if "field" not in column.metadata:
                continue
            value = F.col("`" + column.name.replace("`", "``") + "`")
            if column.metadata["type"] == "number":
                value = value + F.lit(0.0)  # zero has two spellings, with and without a sign
            cells.append(F.struct(F.lit(column.metadata["field"]).alias("field"), F.lit(column.metadata["type"]).alias("type"),
                                  value.cast("string").alias("value")))
        if cells:
            figures = figures.unionByName(table.select(F.lit(entity).alias("entity"), F.inline(F.array(*cells))))
    return figures.groupBy("entity", "field", "type").agg(
        F.count("value").alias("n_values"),
        F.count_distinct(F.when(F.col("type") != "json", F.col("value"))).alias("_distinct")) \
        .select("entity", "field", "type", "n_values", F.when(F.col("type") != "json", F.col("_distinct")).alias("n_distinct"))
