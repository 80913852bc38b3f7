"""A folder of Parquet tables that are replaced by stage-and-swap.

Each table is the folder ``<root>/<name>.parquet``, so a store is also a valid
location for :func:`marketlens.sources.tables.load_tables`.  A replacement is
written in full to a staging folder first (named for this run); only then is
the live folder moved to a backup folder (also named for this run), the
staged folder moved in, and the backup removed.  Several tables change together: once all are staged, a list of them
is written, and only then the first is moved.  A job that stops half-way is
repaired by the next access: every table on such a list is moved in; a single table
without one is moved in if fully staged, otherwise its backup is moved back.  Repair only renames; folders left behind by a stopped
run are never deleted by a later one.

Renames go through the Hadoop file system of the session, so the same code
runs on a local disk and on a cluster file system.  The store assumes one
writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import conform, stored_schema


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = uuid.uuid4().hex[:12]
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Schemas this store wrote, so reading a table back needs no footer scan.
        self._written: dict[str, object] = {}

    # -- paths -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _staging(self, name: str, run: str | None = None) -> str:
        return f"{self.root}/_staging/{name}.parquet.{run or self.run}"

    def _backup(self, name: str, run: str | None = None) -> str:
        return f"{self.root}/_backup/{name}.parquet.{run or self.run}"

    def scratch(self, label: str) -> str:
        """A new folder of this run for a job's side outputs."""
        return f"{self.root}/_work/{label}.{self.run}.{uuid.uuid4().hex[:6]}"

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def _complete(self, path: str) -> bool:
        return self._exists(f"{path}/_SUCCESS")

    def _rename(self, src: str, dst: str) -> None:
        parent = self._Path(dst).getParent()
        self._fs.mkdirs(parent)
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def _remove_own(self, path: str) -> None:
        """Delete a folder this run created (a staging attempt or a backup)."""
        self._fs.delete(self._Path(path), True)

    def _runs_of(self, folder: str, name: str) -> list[tuple[int, str]]:
        """(modification time, run id) of ``folder/<name>.parquet.<run>`` entries."""
        base = self._Path(f"{self.root}/{folder}")
        if not self._fs.exists(base):
            return []
        prefix = f"{name}.parquet."
        return sorted((s.getModificationTime(), s.getPath().getName()[len(prefix):])
                      for s in self._fs.listStatus(base) if s.getPath().getName().startswith(prefix))

    # -- reading -----------------------------------------------------------
    def names(self) -> list[str]:
        """The tables the store holds."""
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if name.endswith(".parquet") and not name.startswith("_"):
                out.append(name[: -len(".parquet")])
        return sorted(out)

    def exists(self, name: str) -> bool:
        self.recover(name)
        return self._complete(self.path(name))

    def read(self, name: str) -> DataFrame:
        self.recover(name)
        path = self.path(name)
        schema = self._written.get(path) or stored_schema(self.spark, path)
        df = self.spark.read.schema(schema).parquet(path)
        try:
            return conform(df, name)
        except KeyError:
            return df

    def read_staged(self, name: str) -> DataFrame:
        """The staged copy of ``name``, before it is swapped in."""
        path = self._staging(name)
        schema = self._written.get(path)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)

    def tables(self, names) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    # -- writing -----------------------------------------------------------
    def recover(self, name: str) -> None:
        """Finish or undo a swap that stopped half-way, by renames only.

        A swap moves live -> backup, staged -> live, then drops the backup,
        so a missing live table next to a backup marks a swap that stopped.
        A staged copy without a missing live table was never swapped (for
        instance because a check refused it) and is left alone.
        """
        self._finish_swaps()
        live = self.path(name)
        if self._exists(live):
            return
        backups = self._runs_of("_backup", name)
        if not backups:
            return
        _, run = backups[-1]
        staged = self._staging(name, run)
        if self._complete(staged):
            self._rename(staged, live)
        else:
            self._rename(self._backup(name, run), live)

    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write ``df`` in full as this run's staged copy of ``name``."""
        self.recover(name)
        staged = self._staging(name)
        if self._exists(staged):
            # Left by a failed attempt of this same run; the name is unique to it.
            self._remove_own(staged)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staged)
        if partition_by:
            self._written.pop(staged, None)
        else:
            self._written[staged] = df.schema

    def swap(self, name: str) -> None:
        """Move this run's staged copy of ``name`` in place of the live table."""
        staged, live, backup = self._staging(name), self.path(name), self._backup(name)
        if not self._complete(staged):
            raise RuntimeError(f"table {name} has no complete staged copy")
        moved_aside = False
        if self._exists(live):
            self._rename(live, backup)
            moved_aside = True
        self._rename(staged, live)
        if staged in self._written:
            self._written[live] = self._written.pop(staged)
        if moved_aside:
            self._remove_own(backup)

    def swap_all(self, names) -> None:
        """Move this run's staged copies of ``names`` in, all of them even if the job stops in between."""
        names = list(names)
        for name in names:
            if not self._complete(self._staging(name)):
                raise RuntimeError(f"table {name} has no complete staged copy")
        # The list counts from the rename on, which makes it appear whole.
        pending, draft = f"{self.root}/_swaps/{self.run}", f"{self.root}/_work/swaps.{self.run}.{uuid.uuid4().hex[:6]}"
        out = self._fs.create(self._Path(draft))
        out.writeUTF("\n".join(names))
        out.close()
        self._rename(draft, pending)
        for name in names:
            self.swap(name)
        self._remove_own(pending)

    def _finish_swaps(self) -> None:
        """Complete the swaps that a stopped job had listed."""
        folder = self._Path(f"{self.root}/_swaps")
        if not self._fs.exists(folder):
            return
        for status in self._fs.listStatus(folder):
            run = status.getPath().getName()
            file = self._fs.open(status.getPath())
            names = file.readUTF().split("\n")
            file.close()
            for name in names:
                staged, live = self._staging(name, run), self.path(name)
                if self._exists(staged):  # else it was moved in before the stop
                    if self._exists(live):
                        self._rename(live, self._backup(name, run))
                    self._rename(staged, live)
            self._rename(f"{self.root}/_swaps/{run}", f"{self.root}/_swapped/{run}.{uuid.uuid4().hex[:6]}")

    def replace(self, tables: Mapping[str, DataFrame],
                partition_by: Mapping[str, list[str]] | None = None) -> None:
        """Stage every table, then swap them all in.

        All outputs are computed from the live tables as they were before the
        call, because nothing is swapped until every table is staged.
        """
        partition_by = partition_by or {}
        for name, df in tables.items():
            self.stage(name, df, partition_by.get(name))
        self.swap_all(tables)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace one table and return it as read back."""
        self.replace({name: df}, {name: partition_by} if partition_by else None)
        return self.read(name)
