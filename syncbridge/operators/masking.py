"""Personal data of the buffer tables masked, so that copies of them can be used for trials."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncbridge.spec import CUSTOMERS, LINEITEMS_TABLE, ORDERS

# A top-level domain that no real address has.
MASKED_DOMAIN = "@masked.invalid"


def masked_email(email: Column, secret: str) -> Column:
    """A keyed digest as an address: equal for equal texts alone, and not to be computed without the secret."""
    key = F.lit(hashlib.sha256(secret.encode()).hexdigest())
    return F.concat(F.sha2(F.concat(key, F.sha2(F.concat(key, email), 256)), 256), F.lit(MASKED_DOMAIN))


def masked_text(text: Column) -> Column:
    """An ``x`` for every character; NULL stays."""
    return F.repeat(F.lit("x"), F.char_length(text))


def mask(table: DataFrame, name: str, secret: str) -> DataFrame:
    """All rows and columns of the buffer table called ``name``, personal data masked."""
    def texts(*columns: str) -> dict[str, Column]:
        return {column: masked_text(F.col(column)) for column in columns}

    if name == CUSTOMERS.table:
        return table.withColumns({"email": masked_email(F.col("email"), secret),
                                  **texts("first_name", "last_name", "phone", "note")})
    if name == ORDERS.table:
        address = F.col("shipping_address")
        for part in ("city", "zip"):
            address = address.withField(part, masked_text(F.col("shipping_address")[part]))
        return table.withColumns({"customer_email": masked_email(F.col("customer_email"), secret), **texts("note"),
                                  "shipping_address": address})
    if name == LINEITEMS_TABLE:
        return table.withColumn("properties", F.transform(
            "properties", lambda entry: entry.withField("value", masked_text(entry["value"]))))
    return table
