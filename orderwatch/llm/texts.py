"""Column expressions for document text, and helpers for processing it in Python UDFs."""

from __future__ import annotations

import os
import string
from pathlib import Path
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which gives the same result and is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer doesn't inline it into later filters and UDFs."""
    return F.explode_outer(F.array(expr))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 8 MB, unless a limit is already configured.

    Spark's default suits narrow rows. With full documents, a few tasks' buffers can exhaust a small executor's memory.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, "8m")
    return df


class CachedBroadcast:
    """Broadcasts a fixed-size model. Each Python worker deserialises it once, so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, model: object) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    @property
    def value(self) -> Any:
        state = self._shared.value
        if "model" not in state:
            state["model"] = cloudpickle.loads(state["packed"])
        return state["model"]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver opens the file; its contents are shipped to executors with the job.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)
