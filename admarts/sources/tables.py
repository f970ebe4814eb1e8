"""Reading the seven source tables with their declared schemas.

A table is stored as Parquet under ``<source_dir>/<name>.parquet`` (a single
file or a directory of part files). Before reading, the schema of every file is
checked against the declared one: a missing column or a column stored with another
type raises :class:`SchemaMismatch` instead of silently producing NULLs.
Extra stored columns are allowed and pruned away by the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from admarts import schemas


FOOTERS_AT_A_TIME = 16


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def check_files(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Check each file of a table by its footer, several at a time. A folder without files is an empty table."""
    files = spark.read.schema(declared).parquet(path).inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_A_TIME) as pool:
        for file, schema in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            check_schema(schema, declared, file)


def read_table(
    spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one source table with its declared schema, after checking it."""
    declared = schema if schema is not None else schemas.SOURCE_SCHEMAS[name]
    path = table_path(source_dir, name)
    version = _version(spark, path)
    key = (path, version, declared.json())
    if version is None or key not in _CHECKED:
        check_files(spark, path, declared)
        if version is not None:
            _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


# Tables already checked, by path, file version and declared schema. Reading
# stored schemas runs small Spark jobs, so a table is checked again only
# after its files change.
_CHECKED: set[tuple] = set()


def _version(spark: SparkSession, path: str) -> tuple | None:
    """Length and modification time of ``path`` (a file, or a folder whose
    time changes when files are added or removed), or None if unknown."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
        return (status.getLen(), status.getModificationTime())
    except Exception:
        return None


SOURCE_TABLES = {
    "requests": "requests_report",
    "impressions": "impressions_report",
    "devices": "model_mapping",
    "formats": "adv_format_mapping",
    "audience": "xau_b2b2c",
    "measures": "complete_views",
    "payments": "payment",
}


class Sources:
    """The inputs of the marts as lazy DataFrames: ``requests``,
    ``impressions``, ``devices``, ``formats``, ``audience``, ``measures`` and
    ``payments``. A table is opened and checked when it is first asked for, so
    a job needs only the tables it uses."""

    def __init__(self, spark: SparkSession, source_dir: str, **given: DataFrame):
        self._spark, self._source_dir = spark, source_dir
        self.__dict__.update(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise AttributeError(name)
        table = read_table(self._spark, self._source_dir, SOURCE_TABLES[name])
        setattr(self, name, table)
        return table

    def replaced(self, **given: DataFrame) -> Sources:
        """The same tables with some exchanged for ``given`` ones."""
        opened = {k: v for k, v in self.__dict__.items() if k in SOURCE_TABLES}
        return Sources(self._spark, self._source_dir, **(opened | given))


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)
