"""Resumable pipeline stages, skipped on rerun if they are complete and their inputs are unchanged."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfrank.functions.hashing import content_digest_sql
from shelfrank.operators.embedding import EncoderLoader
from shelfrank.sources.store import Store

log = logging.getLogger(__name__)


def compute_fingerprint(source: DataFrame | EncoderLoader) -> str:
    """Return an input's fingerprint: a DataFrame's columns and content digest, or an encoder's ``model_id``."""
    if not isinstance(source, DataFrame):
        if not hasattr(source, "model_id"):
            raise ValueError(
                "Give the encoder a model_id, by which a rerun can recognise it"
            )
        return source.model_id
    df = source.toDF(*(f"c{i}" for i in range(len(source.columns))))
    value_exprs = [
        f"to_json({name})" if "map<" in dtype else name for name, dtype in df.dtypes
    ]
    digest = df.selectExpr(
        content_digest_sql(*value_exprs, *(f"{name} IS NULL" for name in df.columns))
    )
    return f"{source.columns} {digest.first()[0]}"


def run_stage(store: Store, stage_fn: Callable[[], None], *inputs: object) -> str:
    """Run ``stage_fn`` and publish its output, unless the store already has it for the same ``inputs``.

    Returns the fingerprint of ``inputs``, which is persisted under the name of ``stage_fn``.
    """
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
    if store.notes.get(stage_fn.__name__) == fingerprint:
        log.info("Stage %s is up to date", stage_fn.__name__)
    else:
        log.info("Running stage %s", stage_fn.__name__)
        stage_fn()
        store.publish(**{stage_fn.__name__: fingerprint})
    return fingerprint
