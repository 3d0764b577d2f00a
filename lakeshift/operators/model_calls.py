"""Calls to a user's model that can be resumed and never pay twice for an answered prompt.

Every reply goes to a store on shared files, under the digest of its prompt. Equal prompts are sent once, and
prompts with a stored reply not at all. The open prompts are sent in waves: a wave has as many tasks as calls
may run at once, so the limit holds however many rows there are and however they are spread. The replies of a
wave are stored before the next one starts, those of failed calls excepted. The first wave has a few prompts for
each task; later ones grow until they take about WAVE_SECONDS. So a run that is killed loses the replies of
about that time, and a quick model gets its prompts in a few waves however many there are.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeshift.sources.storage import run_folder

WAVE_PROMPTS = 20  # prompts that a task of the first wave sends, one after the other
WAVE_SECONDS = 60
KEYS = 16**12  # of the leading digits of a prompt's digest, by which prompts are dealt to waves
_REPLIES = "key string, reply string, error string"


class ModelCallFailed(RuntimeError):
    """The model raised an error for a prompt."""


def stored_replies(prompts: DataFrame, fn: Callable[[str], str], store: str, concurrency: int = 3,
                   on_error: str = "null") -> DataFrame:
    """``(key, reply)`` for every prompt of ``prompts`` (one column ``prompt``), ``key`` being its SHA-256.

    Calls ``fn`` for prompts without a reply in the folder ``store``, which belongs to one model. A failed
    call leaves no reply; with ``on_error='raise'`` its task sends no more, the job stops after the wave, and a
    later run goes on with the prompts still open.
    """
    spark = prompts.sparkSession
    spark.createDataFrame([], _REPLIES).write.mode("append").parquet(store)

    def answered() -> DataFrame:
        return spark.read.schema(_REPLIES).parquet(store).filter("error IS NULL").select("key", "reply").dropDuplicates(["key"])

    open_ = (prompts.filter("prompt IS NOT NULL").select(F.sha2("prompt", 256).alias("key"), "prompt").dropDuplicates(["key"])
             .join(answered(), "key", "left_anti"))
    folder = run_folder(spark, "open_prompts")
    open_.repartitionByRange("key").sortWithinPartitions("key").write.parquet(folder)  # in order, so that a wave reads its own part only
    open_ = spark.read.schema("key string, prompt string").parquet(folder)
    total = open_.count()

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        failed = False
        for batch in batches:
            rows = []
            for key, prompt in zip(batch["key"], batch["prompt"]):
                if failed and on_error == "raise":
                    break
                try:
                    rows.append((key, fn(prompt), None))
                except Exception as error:
                    failed = True
                    rows.append((key, None, f"{type(error).__name__}: {error}"))
            yield pd.DataFrame(rows, columns=["key", "reply", "error"])

    start, size = 0, concurrency * WAVE_PROMPTS
    while total and start < KEYS:
        end = min(KEYS, start + max(1, KEYS * size // total))
        sent = open_.filter((F.col("key") >= f"{start:012x}") & (F.col("key") < (f"{end:012x}" if end < KEYS else "g")))
        errors, began = Observation(), time.monotonic()
        replies = sent.repartition(concurrency).mapInPandas(call, _REPLIES).observe(errors, F.max("error").alias("error"))
        replies.write.mode("append").parquet(store)
        if on_error == "raise" and errors.get.get("error"):
            raise ModelCallFailed(errors.get["error"])
        seconds = time.monotonic() - began
        start, size = end, size * 2 if seconds < WAVE_SECONDS / 2 else max(concurrency, size // 2) if seconds > WAVE_SECONDS else size
    return answered()


def apply_callable(df: DataFrame, fn: Callable[[str], str], input_col: str, output_col: str,
                   concurrency: int = 3, on_error: str = "null", store: str | None = None) -> DataFrame:
    """``df`` with the reply of ``fn`` to ``input_col`` in ``output_col``, at most ``concurrency`` calls at once.

    A NULL prompt and, with ``on_error='null'``, a failed call give NULL; ``'raise'`` fails the job. Replies
    are kept in ``store``; give the same folder again to resume.
    """
    store = store or run_folder(df.sparkSession, "model_replies")
    replies = stored_replies(df.select(F.col(input_col).alias("prompt")), fn, store, concurrency, on_error)
    keyed = df.withColumn("_key", F.sha2(F.col(input_col), 256))
    return keyed.join(replies.select(F.col("key").alias("_key"), F.col("reply").alias(output_col)), "_key", "left").drop("_key")
