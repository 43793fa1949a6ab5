"""Registry of built-in jobs by name, used by the CLI."""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakehaul.plans import (
    audit,
    checkpoints,
    estimates,
    inventory,
    learning,
    live,
    logs,
    manifests,
    multipart,
    progress,
    runs,
    sessions,
    snapshot,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    manifests,
    snapshot,
    estimates,
    inventory,
    sessions,
    multipart,
    checkpoints,
    runs,
    progress,
    logs,
    audit,
    learning,
    live,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for ``job``, or ``None`` if it has no SQL equivalent."""
    return getattr(sys.modules[job.__module__], f"{job.__name__.upper()}_SQL", None)
