"""Jobs of several stages that go on where they were stopped.

Every stage writes its table or model to a new version folder and, as the last thing,
a mark that names this folder. A stage with a mark is read instead of built; what a
stopped stage left behind has no mark and is never read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from basketry.sources.sinks import new_version, write_version


class StoredRun:
    """The finished stages of one job below ``folder``, which all executors can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _mark(self, name: str):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/_finished/{name.replace('/', '.')}")
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def finished(self, name: str) -> str | None:
        """The version that finished stage ``name``, if any did."""
        files, path = self._mark(name)
        if not files.exists(path):
            return None
        file = files.open(path)
        try:
            return file.readLine()
        finally:
            file.close()

    def finish(self, name: str, version: str) -> None:
        """Mark stage ``name`` as finished by ``version``."""
        files, path = self._mark(name)
        file = files.create(path, True)
        file.writeBytes(f"{version}\n")
        file.close()

    def stage(self, name: str, write: Callable[[str], object]) -> str:
        """The folder of stage ``name``; ``write`` fills it under a new version unless the stage has finished."""
        if not self.finished(name):
            version = new_version()
            write(version)
            self.finish(name, version)
        return self.path(name)

    def path(self, name: str) -> str:
        """The folder of a finished stage."""
        return f"{self.folder}/{name}/version={self.finished(name)}"

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        """A stored table, built only if its stage hasn't finished."""
        path = self.stage(name, lambda version: write_version(build(), f"{self.folder}/{name}", version, partition_by))
        return self.spark.read.parquet(path)

    def model(self, name: str, build: Callable[[], PipelineModel]) -> PipelineModel:
        """A stored model, fitted only if its stage hasn't finished."""
        return PipelineModel.load(self.stage(name, lambda v: build().write().save(f"{self.folder}/{name}/version={v}")))
