"""Parquet datasets with atomic updates: an interrupted load leaves the data unchanged.

An overwrite is not atomic, and the output of a merge depends on the rows it replaces, so each
partition is double-buffered in two slots. An update writes once to the inactive slots, then commits
a small manifest that points to the active ones. Assumes a single writer.
"""

import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetill.schemas import INT, build_schema
from tunetill.session import cached, create_empty_df
from tunetill.sources import filesystem
from tunetill.sources.datasets import overwrite_partitions, get_partition_values

log = logging.getLogger(__name__)

_SLOTS = (0, 1)
_UNPARTITIONED = ""


@dataclass(frozen=True)
class _Manifest:
    """Commit metadata: latest update ``number``, active slots, schema and partition column."""

    sequence: int = -1
    number: int = -1
    slots: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    partition_by: str | None = None


@dataclass(frozen=True)
class MergedDataset:
    """A copy-on-write dataset that merges existing and new rows. Read it with :meth:`read`.

    With ``partition_by``, an update reads and rewrites only the specified partitions. Partition
    values must be numbers, dates or plain words.
    """

    path: str
    schema: StructType
    partition_by: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "MergedDataset":
        """Open the existing dataset at ``path``, using its manifest's schema and partitioning."""
        manifest = cls(path, StructType())._manifest(spark)
        if manifest.schema is None:
            raise FileNotFoundError(f"No merged dataset is stored at {path}")
        return cls(path, StructType.fromJson(manifest.schema), manifest.partition_by)

    def read(
        self, spark: SparkSession, partitions: Sequence | None = None
    ) -> DataFrame:
        """Read all rows, or only ``partitions``. The result is empty before the first update."""
        slots = self._manifest(spark).slots
        names = slots if partitions is None else slots.keys() & map(str, partitions)
        if not names:
            return create_empty_df(spark, self.schema)
        folders = [self._folder(name, slots[name]) for name in names]
        reader = spark.read.schema(self.schema).option("basePath", self._rows)
        return reader.parquet(*folders).select(*self.schema.names)

    def partitions(self, spark: SparkSession) -> list[str]:
        """Return the existing partition values as sorted strings."""
        return sorted(self._manifest(spark).slots)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        number: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to their rows plus ``changes``.

        A partitioned dataset evaluates ``changes`` twice, so cache it first.
        """
        self.rewrite(
            changes.sparkSession,
            lambda existing_df: combine(
                existing_df.unionByName(changes, allowMissingColumns=True)
            ),
            (
                get_partition_values(changes, self.partition_by)
                if self.partition_by
                else [_UNPARTITIONED]
            ),
            number,
        )

    def rewrite(
        self,
        spark: SparkSession,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence,
        number: int | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Rewrite ``partitions`` with ``transform``, whose output must stay in those partitions.

        For non-idempotent updates, such as incrementing totals, pass an increasing ``number``.
        The update is skipped unless its number is greater than the last committed one.
        """
        manifest = self._manifest(spark)
        number = manifest.number + 1 if number is None else number
        if number <= manifest.number:
            log.warning(
                "Skipping update %d of %s, which has been applied", number, self.path
            )
            return
        target_slots = {
            name: 1 - manifest.slots.get(name, 1) for name in map(str, partitions)
        }

        def list_files(name: str) -> list[str]:
            return filesystem.list_names(spark, self._folder(name, target_slots[name]))

        stale_files = {name: list_files(name) for name in target_slots}
        self._write(
            transform(self.read(spark, partitions)).to(self.schema),
            target_slots,
            clustered,
        )
        # Each write generates new file names, so an unchanged listing means no rows were written.
        written = {
            name: target_slots[name]
            for name in target_slots
            if list_files(name) != stale_files[name]
        }
        unchanged = {
            name: slot
            for name, slot in manifest.slots.items()
            if name not in target_slots
        }
        layout = self.schema.jsonValue(), self.partition_by
        self._publish(
            spark,
            _Manifest(manifest.sequence + 1, number, unchanged | written, *layout),
        )

    def _write(
        self, df: DataFrame, target_slots: dict[str, int], clustered: bool
    ) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        partition = F.concat_ws("", *partition_cols)
        slot_exprs = [
            F.when(
                partition.isin([p for p in target_slots if target_slots[p] == slot]),
                slot,
            )
            for slot in _SLOTS
        ]
        partition_error = F.raise_error(
            F.concat(F.lit("The update does not name the partition "), partition)
        )
        output_df = df.withColumn("slot", F.coalesce(*slot_exprs, partition_error))
        overwrite_partitions(
            output_df,
            self._rows,
            [*partition_cols, "slot"],
            clustered or not partition_cols,
        )

    def _publish(self, spark: SparkSession, manifest: _Manifest) -> None:
        path = self._manifest_path(manifest.sequence % len(_SLOTS))
        filesystem.write_text_file(spark, path, json.dumps(asdict(manifest)))

    def _manifest(self, spark: SparkSession) -> _Manifest:
        """Return the latest readable manifest of the two copies.

        If the newer copy is truncated, the older one still points to intact slots.
        """
        manifests = [_Manifest()]
        for slot in _SLOTS:
            with suppress(json.JSONDecodeError):
                fields = json.loads(
                    filesystem.read_text_file(spark, self._manifest_path(slot))
                )
                manifests.append(_Manifest(**fields))
        return max(manifests, key=lambda manifest: manifest.sequence)

    def _manifest_path(self, slot: int) -> str:
        return f"{self.path}/manifest-{slot}.json"

    def _folder(self, partition: str, slot: int) -> str:
        parent = f"/{self.partition_by}={partition}" if self.partition_by else ""
        return f"{self._rows}{parent}/slot={slot}"

    @property
    def _rows(self) -> str:
        # Use a hidden path so readers that bypass the manifest fail instead of reading both slots.
        return f"{self.path}/_slots/rows"


@dataclass(frozen=True)
class LayeredDataset:
    """A merge-on-read dataset with one row per ``key``, stored in size-tiered layers.

    Each load writes a new layer and compacts only layers of similar or smaller size into it. The
    cost of a daily load therefore scales with its input, regardless of key distribution, and a row
    is rewritten only when its layer doubles. ``combine`` must reduce its input to one row per key,
    regardless of row order or duplicates.
    """

    path: str
    schema: StructType
    key: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        df = self.versions(spark)
        layers = self._layers.partitions(spark)
        return self.combine(df).to(self.schema) if len(layers) > 1 else df

    def versions(self, spark: SparkSession) -> DataFrame:
        """Return the rows of all layers. Each is sorted by key, so key filters can skip files."""
        return self._layers.read(spark).drop("layer")

    def add(self, changes: DataFrame) -> None:
        """Upsert ``changes`` into the dataset. Reapplying them does not affect :meth:`read`."""
        spark = changes.sparkSession
        layers_to_compact = []
        with cached(self.combine(changes)) as new_df:
            row_count = new_df.count()
            # A layer's ID is the bit length of its row count.
            for layer in sorted(map(int, self._layers.partitions(spark))):
                if layer <= row_count.bit_length():
                    row_count += self._layers.read(spark, [layer]).count()
                    layers_to_compact.append(layer)

            def build_layer(existing_df: DataFrame) -> DataFrame:
                df = (
                    self.combine(existing_df.drop("layer").unionByName(new_df))
                    if layers_to_compact
                    else new_df
                )
                return df.orderBy(self.key).withColumn(
                    "layer", F.lit(row_count.bit_length())
                )

            self._layers.rewrite(
                spark,
                build_layer,
                [*layers_to_compact, row_count.bit_length()],
                clustered=True,
            )

    @property
    def _layers(self) -> MergedDataset:
        return MergedDataset(self.path, build_schema(self.schema, layer=INT), "layer")
