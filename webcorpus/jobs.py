"""Job discovery and lookup of each job's reference SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from webcorpus import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs in `plans` and `streaming`, keyed by name."""
    package_modules = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return discover_jobs(
        *(
            importlib.import_module(module.name)
            for modules in package_modules
            for module in modules
        )
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in `modules` that take `spark, data_dir` first and return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_")
        and _is_job(member)
        and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query that produces the same rows as the job from its input tables, if one exists.

    The query is stored under the job's name in the `sql` directory next to the job. It favors readability over
    scalability and serves as the reference implementation in tests.
    """
    return _read_sql(job.__name__)


def _read_sql(name: str) -> str | None:
    """Read an SQL file, inlining the files listed in its `-- uses:` line as common table expressions."""
    candidates = (
        files(package) / "sql" / f"{name}.sql" for package in (plans, streaming)
    )
    sql = next((path.read_text() for path in candidates if path.is_file()), None)
    uses_match = re.search(r"^-- uses: (.+)$", sql or "", re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
