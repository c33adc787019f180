"""Pipelines fed by Structured Streaming file sources.

Record tables arrive as files in a folder; lookups, vocabulary and the cohort are static. Every
query runs with a checkpoint, so a stopped query restarts where it left off:

* Stateless extracts (GP clinical rows, survey conditions, coded answers) append each micro-batch
  to a Parquet file sink, which commits files and offsets together (exactly once).
* The death and operations tables need per-person ranks that late records can change
  (:func:`rerank_stream`). Each micro-batch first stores its raw rows under its batch id (a
  replayed batch overwrites its own rows), then recomputes the person buckets it touched from
  the stored history and overwrites only those bucket partitions of the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from ehr_harmonize import schemas
from ehr_harmonize.plans import clinical, survey
from ehr_harmonize.sources.cdm import Cdm, table_path as path_of

BUCKET = "_bucket"


def stream_table(spark: SparkSession, folder: str, name: str,
                 schema: StructType | None = None, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over one table in ``folder``.

    The table is ``<name>.parquet``, a file or a folder of part files, or with ``pattern`` all
    matching files in ``folder`` itself. New files are picked up as they arrive.
    """
    schema = schema or schemas.INPUTS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # A stream takes a plain path for a folder; as a pattern it can also be a single file.
    return reader.parquet(path_of(folder, name)[:-1] + "[t]")


def create_result(spark: SparkSession, path: str, schema: StructType, *partitions: str) -> None:
    """Make the result's folder, so that a stream without any row leaves an empty table."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partitions).parquet(path)


def run_append(df: DataFrame, table_path: str, checkpoint: str) -> None:
    """Run a stateless stream until all available input is consumed, appending to Parquet."""
    create_result(df.sparkSession, table_path, df.schema)
    query = (df.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start(table_path))
    query.awaitTermination()


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored result of a stream."""
    return spark.read.schema(schema).parquet(path)


# ---- stateless extracts --------------------------------------------------------------------------

def gp_clinical_stream(cdm: Cdm, conditions: DataFrame, members: DataFrame, table_path: str,
                       checkpoint: str) -> DataFrame:
    """GP clinical rows of streamed condition records, appended exactly once."""
    run_append(clinical.gp_clinical(cdm.with_tables(condition_occurrence=conditions), members),
               table_path, checkpoint)
    return read_result(cdm.spark, table_path, schemas.GP_CLINICAL)


def survey_conditions_stream(spark: SparkSession, answers_stream: DataFrame, table_path: str,
                             checkpoint: str) -> DataFrame:
    """Current conditions of streamed survey answers; ``date_index`` is ranked over the stored
    answers once all input is read, since a late answer can shift a person's dates."""
    run_append(survey.current_conditions(answers_stream), table_path, checkpoint)
    stored_schema = StructType([f for f in schemas.SURVEY_CONDITIONS.fields
                                if f.name not in ("date_index", "time_index")])
    stored = read_result(spark, table_path, stored_schema)
    return survey.survey_conditions(stored).drop("time_index")


def survey_coding_stream(cdm: Mapping[str, DataFrame], answers_stream: DataFrame,
                         table_path: str, checkpoint: str) -> DataFrame:
    """Coded answers (eid, survey_date, value) of streamed survey answers."""
    coded = survey.code_answers(survey.current_conditions(answers_stream),
                                survey.dictionary_terms(cdm["dc6_coding"]),
                                survey.synonym_terms(cdm["term_map"]))
    run_append(coded.select("eid", "survey_date", "value"), table_path, checkpoint)
    schema = StructType().add("eid", LongType()).add("survey_date", DateType()).add(
        "value", StringType())
    return read_result(answers_stream.sparkSession, table_path, schema)


# ---- tables with per-person ranks -----------------------------------------------------------------

def person_bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def rerank_stream(records: DataFrame, rebuild: Callable[[DataFrame], DataFrame], person: str,
                  out_person: str, out_schema: StructType, table_path: str, history_path: str,
                  checkpoint: str, buckets: int = 64) -> DataFrame:
    """Keep a table of per-person ranks current while its source records stream in.

    ``rebuild`` turns source records into table rows and must work person by person (its
    windows and aggregations keyed by person), so a bucket of persons can be recomputed alone.
    Each micro-batch is stored under ``history_path`` by person bucket and batch id, then the
    buckets it touched are rebuilt from their whole stored history and replace only their own
    partitions of ``table_path``. A replayed batch rewrites its own history rows, so the result
    is exactly once. Returns the table once all available input is consumed.
    """
    spark = records.sparkSession
    columns = records.columns

    def upsert(batch: DataFrame, batch_id: int) -> None:
        raw = batch.withColumn(BUCKET, person_bucket(person, buckets)).withColumn(
            "_batch", F.lit(batch_id))
        (raw.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET, "_batch").parquet(history_path))
        # At most ``buckets`` values: a bounded list to prune the stored history with.
        touched = [r[0] for r in raw.select(BUCKET).distinct().collect()]
        if not touched:
            return
        history = (spark.read.parquet(history_path).filter(F.col(BUCKET).isin(touched))
                   .select(*columns))
        (rebuild(history).withColumn(BUCKET, person_bucket(out_person, buckets))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(table_path))

    stored_schema = StructType([*out_schema.fields, StructField(BUCKET, IntegerType())])
    create_result(spark, table_path, stored_schema, BUCKET)
    query = (records.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_result(spark, table_path, stored_schema).drop(BUCKET)


def death_stream(cdm: Cdm, deaths: DataFrame, array_members: DataFrame, table_path: str,
                 history_path: str, checkpoint: str, buckets: int = 64) -> DataFrame:
    """The death table of streamed death records, re-ranked as late records arrive."""
    def rebuild(history: DataFrame) -> DataFrame:
        return clinical.death_table(cdm.with_tables(death=history), array_members)

    return rerank_stream(deaths, rebuild, "person_id", "eid", schemas.DEATH_OUT, table_path,
                         history_path, checkpoint, buckets)


def operations_stream(cdm: Cdm, procedures: DataFrame, members: DataFrame, table_path: str,
                      history_path: str, checkpoint: str, buckets: int = 64) -> DataFrame:
    """The operations table of streamed procedure records; visits and vocabulary are static.

    A late procedure can shift a person's instance and array indexes (and so the record ids), so
    the person's bucket is recomputed from its whole procedure history.
    """
    def rebuild(history: DataFrame) -> DataFrame:
        return clinical.hesin_oper(cdm.with_tables(procedure_occurrence=history), members)

    return rerank_stream(procedures, rebuild, "person_id", "eid", schemas.HESIN_OPER,
                         table_path, history_path, checkpoint, buckets)
