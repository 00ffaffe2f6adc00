"""Running a Python function over the texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Rows turned into Python objects at a time; an Arrow batch may hold thousands.
SLICE_ROWS = 256


def each_text(docs: DataFrame, build: Callable[[], Callable[[str], tuple]], fields: str, *,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One output row per input row: the id, then what the function returns for the text.

    ``build`` runs once per task and returns the function, so that models and
    lookup tables are set up there. A null text is passed as the empty string.
    Rows are independent of each other: nothing is shuffled, and a lost
    executor's partitions are simply computed again.
    """
    added = StructType.fromDDL(fields)
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *added.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = build()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = [function(text or "") for text in part.column(1).to_pylist()]
                columns = [pa.array(values, type=field.type)
                           for values, field in zip(zip(*rows), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow[0].type), *columns], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
