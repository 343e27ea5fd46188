"""Published tables and CSV export.

A published table is a folder of versions. ``publish`` writes the new seasons to a
folder of their own and then names them in a new list of current folders, which
appears in one step under the next number. A run that stops at any point leaves the
table as it was; running it again completes it. Readers open only folders that the
latest list names, so they never see half a season, and a job can read the table that
it is about to replace. Two writers can't both put the same number in place: the later
one fails and is run again.

Folders that no list names any more are kept, for readers that still use them and for
a look at earlier states; clear them like other old files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.session import materialize

_LISTS = "_current"
_VERSION = "published"


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path in it, and the JVM."""
    jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    at = jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(context)
    return files, files.makeQualified(at), jvm


def _names(spark: SparkSession, path: str) -> list[str]:
    files, at, _ = _folder(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(at)) if files.exists(at) else []


def _latest(spark: SparkSession, path: str) -> dict:
    """The newest list: its number, the table's schema and the folder of each part."""
    lists = [n for n in _names(spark, f"{path}/{_LISTS}") if n.endswith(".json")]
    if not lists:
        return {"number": 0, "parts": {}}
    files, at, jvm = _folder(spark, f"{path}/{_LISTS}/{lists[-1]}")
    stream = files.open(at)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, listed: dict) -> None:
    """Put a new list in place; fails if another writer took its number."""
    name = f"{path}/{_LISTS}/{listed['number']:012}.json"
    files, target, jvm = _folder(spark, name)
    _, draft, _ = _folder(spark, f"{path}/{_LISTS}/{uuid.uuid4().hex}.draft")
    stream = files.create(draft, False)
    try:
        stream.writeBytes(json.dumps(listed))
    finally:
        stream.close()
    never_over = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), files.getConf()).rename(draft, target, never_over)


def _parts(by: str, seasons: list) -> set[str]:
    """The folder names of seasons."""
    return {f"{by}={'__HIVE_DEFAULT_PARTITION__' if s is None else s}" for s in seasons}


def publish(df: DataFrame, path: str, by: str | None = "season", replaced: list | None = None) -> DataFrame:
    """Make the rows of ``df`` the current ones of the table at ``path``, and return the table.

    ``replaced`` lists the seasons that ``df`` stands for: those without a row in it
    are removed, all others stay. Without a list, ``df`` is the whole table. With
    ``by`` None the table has no seasons and is replaced as a whole.
    """
    spark = df.sparkSession
    before = _latest(spark, path)
    version = f"{_VERSION}=v{uuid.uuid4().hex}"
    writer = (df.hint("rebalance", F.col(by)) if by else df).write
    (writer.partitionBy(by) if by else writer).parquet(f"{path}/{version}")
    written = [n for n in _names(spark, f"{path}/{version}") if n.startswith(f"{by}=")] if by else [""]
    kept = {} if replaced is None else {n: v for n, v in before["parts"].items() if n not in _parts(by, replaced)}
    listed = {"number": before["number"] + 1, "schema": df.schema.jsonValue(), "parts": kept | {n: version for n in written}}
    _switch(spark, path, listed)
    return read_published(spark, path)


def read_published(spark: SparkSession, path: str, seasons: list | None = None, by: str = "season") -> DataFrame | None:
    """The table at ``path`` as last published, or None if it never was; ``seasons`` opens only those."""
    listed = _latest(spark, path)
    if not listed["number"]:
        return None
    schema = T.StructType.fromJson(listed["schema"])
    wanted = None if seasons is None else _parts(by, seasons)
    parts = [f"{path}/{v}/{n}".rstrip("/") for n, v in listed["parts"].items() if wanted is None or n in wanted]
    if not parts:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(_VERSION, T.StringType())]))
    return stored.option("basePath", path).parquet(*parts).select(*schema.names)


def _season_sums(df: DataFrame, by: str) -> DataFrame:
    """Rows per season and a sum over them that changes with any value, whatever their order."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(20,0)")).alias("content"))


def ingest_new_seasons(df: DataFrame, path: str, by: str = "season") -> list:
    """Publish the seasons of ``df`` that the table at ``path`` lacks or holds with other rows; returns them.

    Seasons that ``df`` doesn't hold stay as they are.
    """
    df = materialize(df)
    stored = read_published(df.sparkSession, path)
    sums = _season_sums(df, by)
    new = sums if stored is None else sums.exceptAll(_season_sums(stored, by))
    seasons = [r[by] for r in new.select(by).collect()]
    if seasons or stored is None:
        listed = df.sparkSession.createDataFrame([(s,) for s in seasons], T.StructType([T.StructField("_new", df.schema[by].dataType)]))
        publish(df.join(F.broadcast(listed), F.col(by).eqNullSafe(F.col("_new")), "left_semi"), path, by, seasons)
    return seasons


def write_csv(df: DataFrame, path: str) -> None:
    """CSV export with a header row (one folder of part files)."""
    df.write.mode("overwrite").option("header", True).csv(path)
