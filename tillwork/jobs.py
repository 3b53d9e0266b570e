"""Job discovery and loading of each job's reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template
from types import ModuleType

from pyspark.sql import DataFrame

from tillwork import plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return all public `(spark, source, ...) -> DataFrame` functions in `plans` and `streaming`, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `module`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def load_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query that reproduces the job's default output from an export's tables, or None.

    The query is stored next to the job's module as `<job>.sql` and is not optimised for scale.
    Each `${name}` placeholder is replaced with the contents of the library's `<name>.sql` file.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _render_sql_template(path) if path.exists() else None


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def _render_sql_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8").strip())
    package_dir = Path(__file__).parent
    includes = {
        name: _render_sql_template(next(package_dir.rglob(f"{name}.sql")))
        for name in template.get_identifiers()
    }
    return template.safe_substitute(includes)
