"""Tables in versions: folders that are written once, and a log that says which of them make up the table.

Layout of a table::

    data/write=<id>/[<column>=<value>/]   the rows of one write
    versions/00000012                     what version 12 consists of, as JSON

A write puts its rows into a new folder. Only when they are complete does the next version appear, by renaming one small
file, so readers always see a whole version, and a write that stops half-way changes nothing. Unchanged partitions are
shared between versions. Folders are never changed or removed, hence any version can be read, and made the latest again.
A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.session import list_names, read_text, write_text

# Task outputs are moved into place at task commit, which saves most of the time that many small partitions take. What a
# failed write leaves behind belongs to no version.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
WHOLE = ""


@dataclass(frozen=True)
class Version:
    """``parts`` names the write that holds each partition value; a table without partitions has the part ''.

    ``note`` is what the writer wants to be remembered, such as the version of another table that this one was made of.
    """

    number: int
    schema: str
    by: str | None
    parts: dict[str, str]
    note: dict = field(default_factory=dict)


class VersionedTable:
    """One table under ``path``; writes partition it by the values of column ``by``, if given."""

    def __init__(self, spark: SparkSession, path: str, by: str | None = None):
        self.spark, self.path, self.by = spark, path.rstrip("/"), by

    # -- the log -------------------------------------------------------------

    def numbers(self) -> list[int]:
        return sorted(int(name) for name in list_names(self.spark, f"{self.path}/versions") if name.isdigit())

    def version(self, number: int | None = None) -> Version | None:
        """Version ``number``, by default the latest; None if there is none yet."""
        if number is None:
            number = max(self.numbers(), default=None)
        return None if number is None else Version(**json.loads(read_text(self.spark, f"{self.path}/versions/{number:08d}")))

    def _add(self, schema: str, by: str | None, parts: dict[str, str], note: Mapping) -> int:
        number = max(self.numbers(), default=-1) + 1
        version = Version(number, schema, by, parts, dict(note))
        write_text(self.spark, f"{self.path}/versions/{number:08d}", json.dumps(asdict(version)))
        return number

    # -- writing -------------------------------------------------------------

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Rows in a new folder: its name, and the partition values it holds."""
        name = f"write={uuid.uuid4().hex}"
        if not self.by:
            rows.write.options(**WRITE_OPTIONS).parquet(f"{self.path}/data/{name}")
            return name, [WHOLE]
        # small partitions share a task, large ones are split
        rows.hint("rebalance", self.by).write.options(**WRITE_OPTIONS).partitionBy(self.by).parquet(f"{self.path}/data/{name}")
        return name, [d.split("=", 1)[1] for d in list_names(self.spark, f"{self.path}/data/{name}") if d.startswith(f"{self.by}=")]

    def replace(self, rows: DataFrame, note: Mapping = {}) -> int:
        """Replace the whole table; returns the new version's number."""
        name, values = self._write(rows)
        return self._add(rows.schema.json(), self.by, dict.fromkeys(values, name), note)

    def replace_parts(self, rows: DataFrame, values: Iterable, note: Mapping = {}) -> int:
        """Replace the partitions ``values`` by their rows in ``rows``; those without rows are empty from now on."""
        values = list(values)
        name, found = self._write(rows.where(F.col(self.by).isin(values)))
        before, gone = self.version(), set(map(str, values))
        kept = {v: w for v, w in before.parts.items() if v not in gone} if before else {}
        return self._add(rows.schema.json(), self.by, kept | dict.fromkeys(found, name), note)

    def restore(self, number: int) -> int:
        """Make an earlier version the latest again, as a new version."""
        old = self.version(number)
        return self._add(old.schema, old.by, old.parts, old.note | {"restored": number})

    # -- reading -------------------------------------------------------------

    def read(self, number: int | None = None, values: Iterable | None = None) -> DataFrame:
        """Rows of a version, by default the latest, or of its partitions ``values`` alone: others aren't even listed.

        They stay readable whatever is written later.
        """
        version = self.version(number)
        if version is None:
            raise FileNotFoundError(f"no table in {self.path}")
        wanted = version.parts if values is None else version.parts.keys() & set(map(str, values))
        return self._rows(version, [(v, version.parts[v]) for v in wanted]).drop("write")

    def _rows(self, version: Version, parts: Iterable[tuple[str, str]]) -> DataFrame:
        """Rows of the given parts (value, write) as ``version`` describes them, with the column ``write``."""
        schema = T.StructType.fromJson(json.loads(version.schema))
        paths = [f"{self.path}/data/{write}" + (f"/{version.by}={value}" if version.by else "") for value, write in sorted(parts)]
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("write", F.lit(None).cast("string"))
        rows = self.spark.read.schema(schema.add("write", "string")).option("basePath", f"{self.path}/data").parquet(*paths)
        return rows.select(*schema.names[:-1], "write")

    def changed_since(self, number: int | None) -> list[str]:
        """Partition values whose rows were written or cleared after version ``number``; all, if that is None."""
        now, then = self.version().parts, self.version(number).parts if number is not None else {}
        return sorted(v for v in now.keys() | then.keys() if now.get(v) != then.get(v))

    def history(self) -> tuple[DataFrame, DataFrame]:
        """All versions at once: the rows of every write, and (version, note, write, value), a row per part of a version.

        A part that several versions share is there once, to be joined with those by ``write`` and value.
        """
        versions = [self.version(n) for n in self.numbers()]
        rows = self._rows(versions[-1], {part for v in versions for part in v.parts.items()})
        parts = [(v.number, json.dumps(v.note), write.removeprefix("write="), value) for v in versions for value, write in v.parts.items()]
        return rows, self.spark.createDataFrame(parts, "version int, note string, write string, value string")
