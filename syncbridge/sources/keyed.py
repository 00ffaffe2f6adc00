"""Tables that change by key, at a cost that follows the change and not the table.

Rows are dealt to buckets by a hash of their key, one folder each. Update ``n`` writes the new rows
of the keys it names to a folder of its own, ``order=2n+1``. Reading finds for every
bucket the latest full copy and the updates since, and keeps the newest rows of each key. From
time to time the buckets with many updates are written in full, to ``order=2n`` before update ``n``.
The first copy is ``order=-2``.

No file is ever changed, so readers aren't disturbed, an update that failed half-way isn't seen,
and one that is repeated replaces its own folder. Folders older than the latest full copy of all
their buckets aren't read any more and can be removed by whoever runs the storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

# Updates that a bucket may gather before it is written in full.
MERGE_AFTER = 8
FIRST = -2


class KeyedTable:
    """A table of ``schema`` below ``root``. ``key`` and ``buckets`` have to stay what they were when it was created."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: StructType, buckets: int = 64):
        self.spark, self.root, self.key, self.schema, self.buckets = spark, root.rstrip("/"), key, schema, buckets

    def _folders(self, before: int | None) -> dict[int, list[int]]:
        """For every bucket the orders that make it up, the latest full copy first."""
        jvm = self.spark.sparkContext._jvm
        top = jvm.org.apache.hadoop.fs.Path(self.root)
        files = top.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[int, list[int]] = {}
        if not files.exists(top):
            return found
        orders = sorted(int(status.getPath().getName().partition("=")[2]) for status in files.listStatus(top)
                        if files.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")))
        for order in orders:
            if before is None or order < 2 * before:
                for status in files.listStatus(jvm.org.apache.hadoop.fs.Path(f"{self.root}/order={order}")):
                    name, _, bucket = status.getPath().getName().partition("=")
                    if name == "_bucket":
                        found[int(bucket)] = ([] if order % 2 == 0 else found.get(int(bucket), [])) + [order]
        return found

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _read(self, folders: dict[int, list[int]]) -> DataFrame:
        """The newest rows of each key in some buckets."""
        stored = StructType([*self.schema.fields]).add("order", LongType()).add("_bucket", IntegerType())

        def opened(some: dict[int, list[int]]) -> DataFrame:
            paths = [f"{self.root}/order={order}/_bucket={bucket}" for bucket, orders in some.items() for order in orders]
            if not paths:
                return self.spark.createDataFrame([], stored)
            return self.spark.read.schema(stored).option("basePath", self.root).parquet(*paths)

        changed = {bucket: orders for bucket, orders in folders.items() if len(orders) > 1}
        newest = opened(changed).withColumn("_newest", F.max("order").over(Window.partitionBy(*self.key))).where("order = _newest")
        quiet = opened({bucket: orders for bucket, orders in folders.items() if len(orders) == 1})
        return quiet.select(*self.schema.names).unionByName(newest.select(*self.schema.names))

    def _write(self, rows: DataFrame, order: int) -> None:
        rows.select(*self.schema.names, self._bucket().alias("_bucket")).hint("rebalance", "_bucket") \
            .write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.root}/order={order}")

    def exists(self) -> bool:
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/order={FIRST}/_SUCCESS")
        return done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(done)

    def create(self, rows: DataFrame) -> None:
        """Write the table in full, unless it exists."""
        if not self.exists():
            self._write(rows, FIRST)

    def read(self, before: int | None = None) -> DataFrame:
        """The whole table, or as it was before an update."""
        return self._read(self._folders(before))

    def named(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """The rows with the given keys; files of other buckets aren't opened."""
        wanted = {row[0] for row in keys.select(self._bucket()).distinct().collect()}
        folders = {bucket: orders for bucket, orders in self._folders(before).items() if bucket in wanted}
        return self._read(folders).join(keys.select(*self.key).distinct(), self.key, "left_semi")

    def replace(self, rows: DataFrame, update: int) -> None:
        """Write the new rows of all keys that update ``update`` (0, 1, ...) names. Repeating an update changes nothing."""
        self._write(rows, 2 * update + 1)

    def merge(self, update: int, after: int = MERGE_AFTER) -> None:
        """Write buckets with ``after`` updates or more in full. To be called before the rows of ``update`` are written."""
        grown = {bucket: orders for bucket, orders in self._folders(update).items() if len(orders) > after}
        if grown:
            self._write(self._read(grown), 2 * update)

