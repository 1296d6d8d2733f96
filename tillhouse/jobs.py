"""Find the ready-made jobs, and the SQL that defines their results."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = (
    "plans",
    "sources",
    "quality",
    "modelling",
    "history",
    "maintenance",
    "analytics",
    "streaming",
    "publishing",
    "prediction",
)


def discover_jobs() -> dict[str, Job]:
    """The public functions of each area's ``queries`` module, by name. Each takes a session and a data folder."""
    modules = (import_module(f"tillhouse.{area}.queries") for area in AREAS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_options(job: Job) -> dict[str, object]:
    """The optional parameters of a job, with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        option.name: option.default
        for option in parameters
        if option.default is not option.empty
    }


def get_reference_sql(job: Job) -> str | None:
    """DuckDB SQL over the input tables that gives the job's result with its default arguments.

    It is kept in the ``sql`` folder beside the job and may use the terms in ``shared_terms.sql``.
    Jobs that estimate or learn have none. Columns that describe files are left out.
    """
    query = read_job_sql(job)
    return query and with_shared_terms(query)


def read_job_sql(job: Job) -> str | None:
    """The job's file in the ``sql`` folder beside it, as it stands."""
    source = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return source.read_text(encoding="utf-8") if source.is_file() else None


def with_shared_terms(query: str) -> str:
    """``query`` preceded by the definitions in ``shared_terms.sql``."""
    terms = (files("tillhouse") / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{terms}\nSELECT * FROM (\n{query})"
