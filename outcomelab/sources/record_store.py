"""The keyed store that loading, feedback, training and scoring share.

A store is an append log of named batches, in a storage format chosen by name.  A batch
is written once: appending under the same name again changes nothing, so a job that is run
again after a failure neither doubles rows nor renumbers them.  Emptying a store starts its
next generation; readers see it once its first batch is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from outcomelab.sources.tables import _fs, current_path, has_version, write_version
from outcomelab.spec import SurveySpec


class RecordStore:
    """Records of one survey under ``path``; bulk rows also keep the file and line that they came from."""

    def __init__(self, spark: SparkSession, path: str, spec: SurveySpec, storage_format: str = "parquet"):
        self.spark, self.path, self.spec, self.storage_format = spark, path.rstrip("/"), spec, storage_format
        kinds = {spec.write_time: T.TimestampType()} | {c: T.DoubleType() for c in spec.numeric}
        self.schema = T.StructType([
            *[T.StructField(c, kinds.get(c, T.StringType())) for c in spec.stored_columns],
            T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
        self.generation = max((g for g in self._folders(self.path, "generation=") if self._batches(g)), default="generation=000001")

    def _folders(self, path: str, prefix: str) -> list[str]:
        fs, folder, _ = _fs(self.spark, path)
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if n.startswith(prefix))

    def _batches(self, generation: str) -> list[str]:
        root = f"{self.path}/{generation}"
        return [f"{root}/{b}" for b in self._folders(root, "batch=") if has_version(self.spark, f"{root}/{b}")]

    def _batch(self, name: str) -> str:
        return f"{self.path}/{self.generation}/batch={name}"

    def empty(self) -> None:
        """Start anew: batches appended from now on replace all earlier ones."""
        last = max(self._folders(self.path, "generation="), default=self.generation if self.log_paths() else "generation=000000")
        self.generation = f"generation={int(last.removeprefix('generation=')) + 1:06}"

    def log_paths(self) -> list[str]:
        return [current_path(self.spark, b) for b in self._batches(self.generation)]

    def has(self, name: str) -> bool:
        return has_version(self.spark, self._batch(name))

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """The batch ``name``, written unless it was before."""
        if not self.has(name):
            write_version(rows.select(*[c for c in self.schema.names if c in rows.columns]), self._batch(name),
                          storage_format=self.storage_format)
        return self.batch(name)

    def batch(self, name: str) -> DataFrame:
        return self._read([current_path(self.spark, self._batch(name))])

    def log(self) -> DataFrame:
        """All writes of the current generation, later ones not yet resolved."""
        return self._read(self.log_paths()).select(*self.spec.stored_columns)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.format(self.storage_format).schema(self.schema).load(paths)
