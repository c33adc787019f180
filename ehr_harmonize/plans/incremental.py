"""Keeping stored target tables current as corrected and new source rows arrive.

A stored table is a Parquet dataset partitioned by a person bucket (a hash of the person id). An
update touches a set of persons; only their rows are recomputed, from their full merged history,
and only the buckets holding them are rewritten (dynamic partition overwrite). Rows of untouched
persons in those buckets are carried over unchanged. The new bucket contents are checkpointed
before the overwrite, so the write never reads the files it replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehr_harmonize.session import ensure_checkpoint_dir

BUCKET = "_bucket"
# False in the row that holds the place of a bucket without rows: only buckets that are written to
# are replaced, so one that has become empty needs a row.
LIVE = "_live"
DEFAULT_BUCKETS = 64


def person_bucket(col: str, buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def merge_by_key(stored: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``stored`` whose key is not updated, plus all ``updates`` (update wins, new
    keys insert)."""
    keys = [key] if isinstance(key, str) else list(key)
    return stored.join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates)


def write_bucketed(df: DataFrame, path: str, person: str,
                   buckets: int = DEFAULT_BUCKETS) -> None:
    """Store ``df`` partitioned by person bucket, replacing the whole table."""
    (df.withColumns({LIVE: F.lit(True), BUCKET: person_bucket(person, buckets)})
     .write.mode("overwrite").partitionBy(BUCKET).parquet(path))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a stored table with their bucket."""
    return spark.read.parquet(path).filter(LIVE).drop(LIVE)


def replace_persons(spark: SparkSession, path: str, person: str, touched: DataFrame,
                    recomputed: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Replace the stored rows of the ``touched`` persons by ``recomputed`` and return the table.

    ``touched`` has one column, the person id; ``recomputed`` holds the new rows of exactly those
    persons (a person may now have none). Untouched persons keep their stored rows.
    """
    stored = read_bucketed(spark, path)
    ids = touched.select(F.col(touched.columns[0]).alias(person)).distinct()
    buckets_hit = ids.select(person_bucket(person, buckets).alias(BUCKET)).distinct()
    kept = (stored.join(buckets_hit, BUCKET, "left_semi")
            .join(ids, person, "left_anti").select(*stored.columns))
    fresh = recomputed.withColumn(BUCKET, person_bucket(person, buckets)).select(*stored.columns)
    places = buckets_hit.withColumn(LIVE, F.lit(False))
    new_content = (kept.unionByName(fresh).withColumn(LIVE, F.lit(True))
                   .unionByName(places, allowMissingColumns=True))
    ensure_checkpoint_dir(spark)
    # Materialise the new bucket contents, cutting the plan's dependency on the stored files.
    new_content = new_content.checkpoint(eager=True)
    (new_content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    return read_bucketed(spark, path).drop(BUCKET)


def upsert_source(spark: SparkSession, source_path: str, updates: DataFrame, key: str,
                  person: str, rebuild: Callable[[DataFrame], DataFrame], table_path: str,
                  table_person: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``updates`` into a stored source table by ``key`` and refresh a derived table.

    ``rebuild`` turns source rows into derived rows and must work person by person (all windows
    and aggregations keyed by person). Persons of the updated rows - with their new and with
    their previous person id - are rebuilt from their merged source history.
    """
    stored = read_bucketed(spark, source_path).drop(BUCKET)
    keys = updates.select(key).distinct()
    previous_owner = stored.join(keys, key, "left_semi").select(person)
    touched = updates.select(person).unionByName(previous_owner).distinct()
    ensure_checkpoint_dir(spark)
    # Fixed before the stored source is rewritten below.
    touched = touched.checkpoint(eager=True)
    history = merge_by_key(stored.join(touched, person, "left_semi"), updates, key)
    history = history.checkpoint(eager=True)
    replace_persons(spark, source_path, person, touched, history, buckets)
    derived = rebuild(history)
    return replace_persons(spark, table_path, table_person,
                           touched.select(F.col(person).alias(table_person)), derived, buckets)
