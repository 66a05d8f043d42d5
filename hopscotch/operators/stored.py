"""Intermediate tables of iterative jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopscotch.session import scratch_path


class StoredTables:
    """Writes each step of a job under a fresh folder and reads it back.

    That keeps plans short however many steps a job takes, and a lost executor
    costs no more than the tasks of the current step.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = scratch_path(spark, job)
        self.steps = 0

    def put(self, df: DataFrame, counted: Column | None = None, group: str = "steps") -> tuple[DataFrame, int]:
        """The stored table and its number of rows (of those where ``counted`` holds, if given)."""
        self.steps += 1
        path = f"{self.root}/{group}/step-{self.steps}"
        seen = Observation(f"step-{self.steps}")
        df.observe(seen, F.count_if(F.lit(True) if counted is None else counted).alias("n")).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), int(seen.get["n"])

    def together(self, group: str, schema: StructType) -> DataFrame:
        """All tables stored under ``group``, in one scan."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{group}/*")


class BucketedTable:
    """A table that grows step by step, its rows dealt into buckets by some columns.

    Joins with rows dealt out the same way don't shuffle it, however often it is read. Each
    step has a folder of its own. The catalog knows the table only until it is closed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, by: Sequence[str], n_buckets: int):
        self.spark = spark
        self.columns = schema.fieldNames()
        self.by = list(by)
        self.n_buckets = n_buckets
        self.name = f"hopscotch_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        buckets = ", ".join(f"`{c}`" for c in by)
        spark.sql(
            f"CREATE TABLE {self.name} ({columns}, _step INT) USING parquet PARTITIONED BY (_step) "
            f"CLUSTERED BY ({buckets}) INTO {n_buckets} BUCKETS LOCATION {_quoted(f'{root}/{self.name}')}"
        )

    def attach(self, step: int, folder: str) -> None:
        """Keep the rows of a step in ``folder``, which may hold them already."""
        self.spark.sql(f"ALTER TABLE {self.name} ADD PARTITION (_step = {step}) LOCATION {_quoted(folder)}")

    def put(self, df: DataFrame, step: int, folder: str) -> int:
        """Store the rows of a step in ``folder``, and return their number."""
        self.attach(step, folder)
        seen = Observation()
        counted = df.select(*self.columns).observe(seen, F.count(F.lit(1)).alias("n"))
        counted.withColumn("_step", F.lit(step)).write.insertInto(self.name)
        return int(seen.get["n"])

    def dealt(self, df: DataFrame, *by: str) -> DataFrame:
        """``df`` dealt out like the table, by the columns ``by`` in place of the table's own."""
        return df.repartition(self.n_buckets, *(by or self.by))

    def steps(self, first: int, last: int) -> DataFrame:
        return self.spark.table(self.name).where(F.col("_step").between(first, last)).select(*self.columns)

    def close(self) -> None:
        """Take the table's name out of the catalog. Its files stay."""
        self.spark.sql(f"DROP TABLE {self.name}")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class FinishedFolders:
    """Results kept under ``root`` step by step, each step in a fresh folder.

    A step counts once a row of the table ``finished`` names its folder. One that
    was cut short leaves no trace in the result and is done again, so nothing is
    ever overwritten or removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def fresh(self, step: int) -> str:
        """An unused folder for a step."""
        return f"{self.root}/steps/{step}-{uuid.uuid4().hex[:12]}"

    def finish(self, step: int, folder: str, rows: int = 0, note: str = "") -> None:
        """Make a step count, with its number of rows and a note to later runs."""
        log = self.spark.createDataFrame([(step, folder, rows, note)], "step long, folder string, rows long, note string")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/finished")

    def steps(self) -> list[Row]:
        """The finished steps in ascending order: ``step``, ``folder``, ``rows`` and ``note``."""
        schema = "step long, folder string, rows long, note string"
        try:
            return sorted(self.spark.read.schema(schema).parquet(f"{self.root}/finished").collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # nothing has finished yet
                raise
            return []
