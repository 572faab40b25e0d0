"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Every public function defined in these modules is registered as a job.
JOB_MODULES = (
    "pairgauge.plans.pairs.loading",
    "pairgauge.plans.pairs.selection",
    "pairgauge.plans.pairs.training_sets",
    "pairgauge.plans.profiles.distributions",
    "pairgauge.plans.profiles.summaries",
    "pairgauge.plans.models.experiments",
    "pairgauge.plans.models.outputs",
    "pairgauge.plans.models.promotion",
    "pairgauge.plans.models.saved",
    "pairgauge.plans.models.training",
    "pairgauge.plans.evaluation.comparison",
    "pairgauge.plans.evaluation.metrics",
    "pairgauge.plans.evaluation.probabilities",
    "pairgauge.plans.documents.export",
    "pairgauge.plans.documents.history",
    "pairgauge.plans.documents.intake",
    "pairgauge.plans.documents.reports",
    "pairgauge.plans.blocks.maintenance",
    "pairgauge.plans.blocks.reports",
    "pairgauge.plans.links.audit",
    "pairgauge.plans.links.linking",
    "pairgauge.streaming.loading",
    "pairgauge.streaming.monitoring",
)

JOBS: dict[str, Job] = {
    name: member
    for module in map(import_module, JOB_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def get_duckdb_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
