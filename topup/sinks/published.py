"""Tables of current values that a job publishes batch by batch while others read and compact them.

A table is a folder of parts and a folder of numbered manifests. A manifest lists the parts that
count, oldest first; the last part that has a key gives its row. Every change writes a new part in
full and then the next manifest, so readers see the table before or after it, never between. Two
writers cannot both write the same number: the later one looks again and puts its change on top.

Parts that no manifest lists any more stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Manifests that a writer leaves behind its newest one, for readers that have just listed them.
KEPT_MANIFESTS = 100


class PublishedTable:
    """The table at ``root``, whose rows are told apart by the columns ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: Iterable[str]):
        self.spark, self.root, self.key = spark, root.rstrip("/"), list(key)
        self.hadoop = spark._jvm.org.apache.hadoop.fs
        self.conf = spark._jsc.hadoopConfiguration()
        self.manifests = self.hadoop.Path(f"{self.root}/_manifests")
        self.fs = self.manifests.getFileSystem(self.conf)
        self.written: list = []

    def state(self) -> tuple[int, dict]:
        """Number and content of the newest manifest; 0 before the first."""
        names = [s.getPath().getName() for s in self.fs.listStatus(self.manifests)] \
            if self.fs.exists(self.manifests) else []
        numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
        if not numbers:
            return 0, {"parts": [], "writers": {}, "schema": None}
        stream = self.fs.open(self.manifest_path(max(numbers)))
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return max(numbers), json.loads(text)

    def manifest_path(self, number: int):
        return self.hadoop.Path(self.manifests, f"{number:012d}.json")

    def commit(self, change: Callable[[dict], dict | None]) -> int | None:
        """Write the manifest that ``change`` makes of the newest one and return its number;
        None if it makes none."""
        context = self.hadoop.FileContext.getFileContext(self.manifests.toUri(), self.conf)
        while True:
            number, state = self.state()
            changed = change(state)
            if changed is None:
                return None
            draft = self.hadoop.Path(self.manifests, f"_draft-{uuid.uuid4().hex}")
            out = self.fs.create(draft, False)
            out.write(bytearray(json.dumps(changed).encode()))
            out.close()
            target = self.manifest_path(number + 1)
            try:
                context.rename(draft, target, self.spark.sparkContext._gateway.new_array(self.hadoop.Options.Rename, 0))
            except Exception:
                self.fs.delete(draft, False)
                if not self.fs.exists(target):
                    raise
                continue
            self.written.append(target)
            if len(self.written) > KEPT_MANIFESTS:
                self.fs.delete(self.written.pop(0), False)
            return number + 1

    def write_part(self, rows: DataFrame) -> str:
        name = f"part-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{name}")
        return name

    def last_batch(self, writer: str) -> int:
        """The latest batch that ``writer`` has published; -1 before its first."""
        return self.state()[1]["writers"].get(writer, [-1])[0]

    def publish(self, rows: DataFrame, writer: str, batch_id: int) -> int | None:
        """Put a batch's rows on top and return the number of the change.

        The same batch of a ``writer`` again replaces its rows. A batch that comes after a later
        one of the same writer is an old run's and changes nothing; None is returned.
        """
        def outdated(state: dict) -> bool:
            return state["writers"].get(writer, [-1])[0] > batch_id

        if outdated(self.state()[1]):
            return None
        part = self.write_part(rows)

        def on_top(state: dict) -> dict | None:
            if outdated(state):
                return None
            last, old = state["writers"].get(writer, [-1, None])
            parts = [p for p in state["parts"] if last != batch_id or p != old]
            return {"parts": [*parts, part], "schema": rows.schema.json(),
                    "writers": {**state["writers"], writer: [batch_id, part]}}

        return self.commit(on_top)

    def rows_of(self, state: dict) -> DataFrame:
        if state["schema"] is None:
            raise FileNotFoundError(f"nothing is published under {self.root}")
        schema = T.StructType.fromJson(json.loads(state["schema"]))
        place = F.array_position(F.array(*map(F.lit, state["parts"])),
                                 F.element_at(F.split("_metadata.file_path", "/"), -2))
        others = [c for c in schema.names if c not in self.key]
        parts = self.spark.read.schema(schema).parquet(*(f"{self.root}/{p}" for p in state["parts"]))
        return (parts.withColumn("_place", place).groupBy(*self.key)
                .agg(F.max_by(F.struct(*others), "_place").alias("_row"))
                .select(*(F.col(c if c in self.key else f"_row.{c}").alias(c) for c in schema.names)))

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self.rows_of(self.state()[1])

    def rewrite(self, change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int:
        """Write ``change`` of the current rows as one part in the place of all parts it was made
        of. Batches published meanwhile stay on top. Without a change this compacts the table."""
        while True:
            seen = self.state()[1]
            rows = change(self.rows_of(seen))
            part = self.write_part(rows)

            def swapped(state: dict) -> dict | None:
                many = len(seen["parts"])
                if state["parts"][:many] != seen["parts"]:
                    return None  # a batch among them was published again, so they are read again
                return {**state, "parts": [part, *state["parts"][many:]], "schema": rows.schema.json()}

            if (number := self.commit(swapped)) is not None:
                return number
