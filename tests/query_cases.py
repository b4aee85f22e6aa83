"""Run queries end to end on several datasets, using worker processes because one query leaves most cores idle."""

from __future__ import annotations

import importlib
import inspect
import multiprocessing
import pkgutil
import traceback
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ProcessPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import feedsift.queries
from feedsift.queries import history, matches, records, spend
from tests.comparing import assert_matches_sql, collect_rows
from tests.sessions import TINY_LIMITS, start_session

WORKERS = 2


def _discover_queries() -> dict:
    """Map each query function to its reference SQL statement, or None if it has none."""
    sql_by_query = {}
    for module_info in pkgutil.iter_modules(feedsift.queries.__path__):
        if module_info.name not in ("inputs", "sql_parts"):
            module = importlib.import_module(f"feedsift.queries.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    sql_by_query[function] = getattr(
                        module, f"{name.upper()}_SQL", None
                    )
    return sql_by_query


STATEMENTS = _discover_queries()
CASES = {
    "generated": [query for query, statement in STATEMENTS.items() if statement],
    "odd": list(STATEMENTS),
    "empty": list(STATEMENTS),
}


def _check_query(
    dataset: str, query: Callable, data_dir: str, scratch_dir: Path
) -> str | None:
    spark = start_session(scratch_dir)
    if dataset == "salted":
        spark = spark.newSession()
        for key, value in TINY_LIMITS.items():
            spark.conf.set(key, value)
    try:
        result_df = query(spark, data_dir)
        if STATEMENTS[query]:
            assert_matches_sql(result_df, STATEMENTS[query], data_dir)
        else:
            rows = list(map(repr, collect_rows(result_df)))
            assert len(rows) == len(set(rows)), "rows repeat"
            assert bool(rows) == (dataset != "empty"), f"{len(rows)} rows"
    except Exception:
        return traceback.format_exc()
    return None
