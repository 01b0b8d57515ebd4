"""Answering weather-twin requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wxtwin.plans.requests import ANSWER_COLUMNS, MonthProfiles, answer_requests
from wxtwin.sources.requests import normalise_requests
from wxtwin.sources.tables import TWIN_REQUESTS

FILES_PER_BATCH = 4


def twin_answer_stream(spark: SparkSession, request_dir: str, snapshots: DataFrame, store: str,
                       checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Answer the requests landing in ``request_dir`` against the month
    snapshots, appending each batch's answers to ``<store>/answers``.

    The profiles are parsed once, and what a batch prepares for its search is
    kept for the later ones.  A batch's
    answers are written to a folder named by its batch id with overwrite,
    so a replayed batch replaces its own answers and every request is
    answered exactly once.
    """
    profiles = MonthProfiles(snapshots)
    stream = (spark.readStream.schema(TWIN_REQUESTS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(request_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        answers = answer_requests(normalise_requests(batch), profiles)
        answers.write.mode("overwrite").parquet(f"{store}/answers/batch={batch_id}")

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def read_answers(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/answers").select(*ANSWER_COLUMNS)
