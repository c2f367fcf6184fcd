"""Table names and storage paths for the zones of a data lake."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.session import new_scratch_path
from millrace.sources.tables import Table, quoted


@dataclass(frozen=True)
class Lake:
    """The ``stage``, ``shape``, ``serve`` and ``quarantine`` tables of one source system.

    In the session catalog a table is named ``<zone>_<source>.<table>``. In a named ``catalog``, which supports nested
    namespaces, it is ``<catalog>.<zone>.<source>.<table>``. Its location is ``<root>/<zone>/<source>/<table>``.
    """

    spark: SparkSession
    root: str
    source: str
    catalog: str | None = None
    table_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Lake:
        """Create an empty lake with unique namespaces in the shared checkpoint directory."""
        root = new_scratch_path(spark, label)
        return cls(spark, root, re.sub(r"\W", "_", root.rpartition("/")[2]))

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join((self.root.rstrip("/"), *parts))

    def table(self, zone: str, name: str) -> Table:
        """Return the table ``name`` in ``zone``."""
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"a table name may only hold letters, digits and underscores: {name!r}"
            )
        namespace = (
            (self.catalog, zone, self.source)
            if self.catalog
            else (f"{zone}_{self.source}",)
        )
        full_name = ".".join(map(quoted, (*namespace, name)))
        return Table(
            self.spark, full_name, self.path(zone, self.source, name), self.table_format
        )

    def stage(self, name: str) -> Table:
        """Return the stage table ``name``."""
        return self.table("stage", name)

    def stage_tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the stage tables in ``names``, skipping any that do not exist."""
        return {
            name: self.stage(name).read() for name in names if self.stage(name).exists()
        }

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return self.path("checkpoints", self.source, job_name)
