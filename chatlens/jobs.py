"""The catalogue of jobs that run on a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chatlens.plans import (
    archive,
    chats,
    corpus,
    evaluation,
    features,
    language_models,
    languages,
    profiles,
    records,
    scoring,
    training,
    vocabulary,
)
from chatlens.streaming import replays

discover_jobs = (
    corpus,
    features,
    training,
    language_models,
    evaluation,
    vocabulary,
    profiles,
    languages,
    records,
    scoring,
    chats,
    archive,
    replays,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in discover_jobs
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
