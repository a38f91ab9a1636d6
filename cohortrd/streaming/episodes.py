"""Streaming jobs over arriving inpatient and outpatient episodes.

Episodes are read with Structured Streaming from the episode tables'
folders; each micro-batch is harmonised, id-filtered and flagged with the
same column expressions as the batch extract (stateless, so any order and
batching give the same rows).

``streaming_person_outcome_flags`` keeps per-person follow-up flags. Each micro-batch
joins its episodes to the study population, reduces them to per-person flags, compares
these with the flags so far and writes only persons who are new or whose flags rose, as
the batch's own partition. A batch replayed after a restart replaces its partition, so
nothing is lost or counted twice. When enough partitions have gathered, they are merged
into one table of current flags.

``streaming_monthly_episode_counts`` keeps running counts per setting and
start month in a streaming aggregation without a watermark (late rows must
still count; the state holds one row per setting and month, a bounded set),
and saves the small result table anew from each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXTRACT_YEARS, FLAG_COLUMNS
from ..operators.flags import flag_episodes
from ..operators.linkage import follow_up_flags
from ..session import file_system, input_key, materialise, output_path
from ..sinks import datasets
from ..sources.episodes import INPATIENT, OUTPATIENT, blank_id, harmonised
from ..sources.lookups import validated_code_list
from ..sources.tables import CODE_LIST, read_table
from ..plans import common
from ..plans.persons import DEFAULT_COMPARISON


# Files that one micro-batch reads at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000
# Partitions of changed persons after which they are merged.
BATCHES_TO_MERGE = 20
FLAGS = ["cerv_can", "cerv_dysp"]


def episode_stream(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Flagged inpatient and outpatient episodes of 2009-2023 as one stream."""
    codes = validated_code_list(read_table(spark, data_dir, CODE_LIST))
    frames = []
    for s in (INPATIENT, OUTPATIENT):
        path = f"{data_dir.rstrip('/')}/{s.table}.parquet"
        # As a pattern that only this name matches, the path may be one file or a folder of files.
        exact = f"{path[:-1]}[{path[-1]}]"
        raw = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch).parquet(exact)
        raw = raw.where(F.col("fyear").isin(list(EXTRACT_YEARS)) & ~blank_id(F.col("newnhsno")))
        frames.append(harmonised(raw, s))
    stream = frames[0].unionByName(frames[1])
    return flag_episodes(stream, codes, names=list(FLAG_COLUMNS))


def _stream_checkpoint(table: str) -> str:
    # Stream progress lives beside the table it feeds, so the two move together.
    return table.rstrip("/") + "_stream_checkpoint"


def streaming_person_outcome_flags(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, name: str | None = None,
    files_per_batch: int = FILES_PER_BATCH, batches_to_merge: int = BATCHES_TO_MERGE,
) -> DataFrame:
    """Run the flag stream to the end of the available input; return the current flags."""
    table = output_path(spark, name or f"stream_person_flags_{comparison}_{input_key(data_dir)}")
    population = materialise(
        common.study_population(spark, data_dir, comparison).select("final_nhs_number", "dob_census", "fu_lo", "fu_hi")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        before = current_person_flags(spark, table, batch_id).select("final_nhs_number", *[F.col(f).alias(f"old_{f}") for f in FLAGS])
        seen = follow_up_flags(batch, population).join(before, "final_nhs_number", "left")
        rose = [F.col(f) > F.coalesce(f"old_{f}", F.lit(-1)) for f in FLAGS]
        changed = seen.where(rose[0] | rose[1]).select("final_nhs_number", *[F.greatest(f, f"old_{f}").alias(f) for f in FLAGS]).persist()
        try:
            if not changed.isEmpty():
                changed.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")
        finally:
            changed.unpersist()
        if len(_change_folders(spark, table, batch_id + 1)) >= batches_to_merge:
            merge_changes(spark, table, batch_id)

    query = (
        episode_stream(spark, data_dir, files_per_batch)
        .select("newnhsno", "start_date", "cervical_cancer_flag", "cervical_dysplasia_flag")
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", _stream_checkpoint(table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_person_flags(spark, table)


def _merged(spark: SparkSession, table: str) -> tuple[str | None, int]:
    """The latest merged flags (None before the first) and the last batch in them."""
    version = datasets.current_version(spark, f"{table}/merged")
    if version is None:
        return None, -1
    files, place = file_system(spark, version)
    (folder,) = [f.getPath() for f in files.listStatus(place) if f.isDirectory()]
    return folder.toString(), int(folder.getName().removeprefix("upto-"))


def _change_folders(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """Partitions of changed persons that are not merged yet, of the batches ``before`` a given one."""
    files, pattern = file_system(spark, f"{table}/changes/batch=*")
    merged = _merged(spark, table)[1]
    found = {int(f.getPath().getName().removeprefix("batch=")): f.getPath().toString() for f in files.globStatus(pattern) or []}
    return [path for k, path in sorted(found.items()) if k > merged and (before is None or k < before)]


def current_person_flags(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The flag table as of now, or as it was ``before`` a batch: the merged flags and all changes since."""
    merged, _ = _merged(spark, table)
    folders = [*([merged] if merged else []), *_change_folders(spark, table, before)]
    schema = "final_nhs_number string, cerv_can int, cerv_dysp int"
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.groupBy("final_nhs_number").agg(*[F.max(f).alias(f) for f in FLAGS])


def merge_changes(spark: SparkSession, table: str, batch_id: int) -> None:
    """Write the flags up to a batch as one table, which then stands for all changes up to it."""
    version = datasets.new_version(f"{table}/merged")
    current_person_flags(spark, table, batch_id + 1).write.parquet(f"{version}/upto-{batch_id}")
    datasets.commit_version(spark, f"{table}/merged", version)


def streaming_monthly_episode_counts(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Run the counting stream to the end of the available input; return the counts."""
    table = output_path(spark, name or f"stream_monthly_episode_counts_{input_key(data_dir)}")
    counts = (
        episode_stream(spark, data_dir)
        .groupBy("setting", F.trunc("start_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.sum("cervical_dysplasia_flag").cast("long").alias("dysplasia_episodes"),
            F.sum("cervical_cancer_flag").cast("long").alias("cancer_episodes"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        datasets.replace_dataset(batch, table)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", _stream_checkpoint(table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return datasets.current_dataset(spark, table)
