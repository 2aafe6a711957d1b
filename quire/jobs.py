"""Catalog of the runnable jobs, by name.

Each job is a function ``(spark, folder) -> DataFrame`` that reads its input
tables from ``folder`` (``<folder>/<table>.parquet``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quire.plans import (
    key_value, messages, novels, people, quotations, search, sentiment, spelling, starter, text_mining, topics, user_jobs, verse_index,
    verses,
)
from quire.streaming import events, response_times, visits, words

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    verses, verse_index, search, novels, messages, sentiment, people, key_value, starter, text_mining, user_jobs, words, events,
    response_times, visits, spelling, topics, quotations,
)


def available() -> dict[str, Job]:
    """Every public ``(spark, folder)`` job of the plan and stream modules, as ``module.function``."""
    import inspect

    found: dict[str, Job] = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            # Readers of input tables share the signature but are not jobs.
            if fn.__module__ != module.__name__ or name.startswith(("_", "read_")) or name == "code_pairs":
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[f"{module.__name__.rsplit('.', 1)[-1]}.{name}"] = fn
    return found
