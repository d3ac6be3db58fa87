"""Reference-counted DataFrame caching.

Spark shares one cache entry among all DataFrames with the same plan, so unpersisting one evicts it for all of them.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame

_persisted_dfs: list[DataFrame] = []
_lock = threading.Lock()


def persist_df(df: DataFrame) -> DataFrame:
    """Persist a DataFrame until :func:`unpersist_df` is called on it."""
    with _lock:
        _persisted_dfs.append(df.persist())
    return df


def unpersist_df(df: DataFrame) -> None:
    """Stop tracking a DataFrame and unpersist it, unless another with the same plan is still in use."""
    with _lock:
        _persisted_dfs[:] = [other for other in _persisted_dfs if other is not df]
        if not any(map(df.sameSemantics, _persisted_dfs)):
            df.unpersist()
