"""Parquet tables that support the two idempotent write patterns the jobs need.

`PartitionedTable` overwrites whole partitions; `BatchTable` appends named batches. In both cases,
writing the same data twice has the same effect as writing it once. Each table supports only one
writer at a time.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.session import session_settings
from quotemill.sources import files
from quotemill.workspace import cached

_LISTING_PARALLELISM_CONF_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Convert a StructType or DDL string to a schema with every column nullable, as in Parquet."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_new_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a directory that must not exist yet, and return the stored table."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


class PartitionedTable:
    """A table that is updated atomically by overwriting only the affected partitions.

    Each partition has two slots. New rows are written to the inactive slot, and a single pointer
    update commits all written partitions, so a crash never exposes a partial write. The other slot
    retains the previous version, so read the table through this class, not as a plain directory.

    Partition columns must be low-cardinality and non-null: a date or a fixed number of buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *partition_by: str,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)
        self.partition_by = partition_by
        self._slots = files.AtomicPointer(spark, path, initial={})

    def partitions(self) -> list[str]:
        """Return the distinct values of the first partition column as sorted strings."""
        return sorted(set(map(_first_partition_value, self._slots.get())))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, pruning the scan and the file listing to ``partitions`` if given."""
        slots = self._slots.get()
        if partitions is not None:
            requested = set(map(str, partitions))
            slots = {
                label: slot
                for label, slot in slots.items()
                if _first_partition_value(label) in requested
            }
        return self._read(slots)

    def replace(self, df: DataFrame, partitions: Iterable[object] = ()) -> None:
        """Atomically overwrite the partitions present in ``df``.

        Also removes all existing rows whose first partition column value is in ``partitions``.
        """
        slots = self._slots.get()
        observation = Observation()
        label_col = self._label(F.struct(*self.partition_by))
        is_slot_zero_active = label_col.isin(
            [label for label, slot in slots.items() if slot == 0]
        )
        df = df.select(
            *self.schema.names, is_slot_zero_active.cast("int").alias("slot")
        )
        writer = df.observe(observation, self._labels().alias("labels")).write
        # A table with no partition directories can skip staging, which would move every partition.
        is_new = not files.list_partition_values(
            self.spark, self.path, self.partition_by[0]
        )
        writer.mode("append" if is_new else "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.partition_by, "slot").parquet(self.path)

        values_to_clear = set(map(str, partitions))
        retained_slots = {
            label: slot
            for label, slot in slots.items()
            if _first_partition_value(label) not in values_to_clear
        }
        updated_slots = {
            label: int(slots.get(label) == 0) for label in observation.get["labels"]
        }
        self._slots.set(retained_slots | updated_slots)

    def drop(self, partition: object) -> None:
        """Drop a top-level partition from the table's metadata without deleting its files."""
        slots = self._slots.get()
        dropped = {
            label for label in slots if _first_partition_value(label) == str(partition)
        }
        if dropped:
            self._slots.set(
                {label: slot for label, slot in slots.items() if label not in dropped}
            )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        cache: bool = True,
    ) -> None:
        """Overwrite the partitions in ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        The updates are evaluated twice. Disable ``cache`` if they are cheap to recompute.
        """
        if not (slots := self._slots.get()):
            self.replace(
                self._balanced(
                    merge_fn(
                        create_empty_dataframe(self.spark, self.schema), updates_df
                    )
                )
            )
            return
        with cached(updates_df) if cache else nullcontext():
            if affected_labels := updates_df.agg(self._labels()).first()[0]:
                existing_df = self._read(
                    {label: slots[label] for label in affected_labels if label in slots}
                )
                self.replace(self._balanced(merge_fn(existing_df, updates_df)))

    def _read(self, slots: Mapping[str, int]) -> DataFrame:
        if not slots:
            return create_empty_dataframe(self.spark, self.schema)
        slot_paths = (
            f"{self.path}/{label}/slot={slot}" for label, slot in sorted(slots.items())
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        # Cap listing parallelism: launching a task per directory costs more than listing it.
        parallelism = self.spark.sparkContext.defaultParallelism
        with session_settings(
            self.spark, {_LISTING_PARALLELISM_CONF_KEY: str(parallelism)}
        ):
            return reader.parquet(*slot_paths).to(self.schema)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so small partitions get one file and large ones split across tasks."""
        return df.hint("rebalance", *self.partition_by)

    def _labels(self) -> Column:
        """Aggregate the distinct partition paths, formatting each once rather than per row."""
        return F.transform(F.collect_set(F.struct(*self.partition_by)), self._label)

    def _label(self, row: Column) -> Column:
        """Build a row's relative partition path (its label), e.g. ``ds=2025-01-27/bucket=3``."""
        segments = (
            F.concat(F.lit(f"{col}="), row[col].cast("string"))
            for col in self.partition_by
        )
        return F.concat_ws("/", *segments)


def _first_partition_value(label: str) -> str:
    return label.partition("/")[0].partition("=")[2]


class BatchTable:
    """An append-only table with one directory per batch, so a rerun overwrites its own output."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)
        self.partition_by = list(partition_by)

    def create(self) -> None:
        """Create the table if absent, writing an empty batch so readers can infer the schema."""
        if not files.exists(self.spark, self.path):
            self.append(create_empty_dataframe(self.spark, self.schema), "empty")

    def append(self, df: DataFrame, batch_name: str) -> int:
        """Write the table's columns from ``df`` as the named batch and return the row count."""
        observation = Observation()
        writer = (
            df.select(self.schema.names)
            .observe(observation, F.count("*").alias("rows"))
            .write
        )
        batch_path = f"{self.path}/batch={files.validate_folder_name(batch_name)}"
        writer.partitionBy(self.partition_by).mode("overwrite").parquet(batch_path)
        return observation.get["rows"]

    def batches(self) -> list[str]:
        """Return the sorted names of the stored batches."""
        return sorted(files.list_partition_values(self.spark, self.path, "batch"))

    def read(self) -> DataFrame:
        """Read all batches, returning an empty DataFrame if nothing has been written yet."""
        return self.read_labelled().drop("batch")

    def read_labelled(self) -> DataFrame:
        """Read all batches, with the batch name in a trailing ``batch`` column."""
        read_schema = StructType(list(self.schema)).add("batch", "string")
        if not files.exists(self.spark, self.path):
            return create_empty_dataframe(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema)
            .parquet(self.path)
            .select(read_schema.names)
        )
