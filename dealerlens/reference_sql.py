"""Reference SQL for the jobs, run by DuckDB over the same tables.

Each ``sql/<name>.sql`` beside a job's code states, independently of the Spark plan, what
the job of the same name returns; the tests compare the two.  The SQL reads the tables as
views named after them and takes the run parameters as ``${as_of}``, ``${first}`` and
``${last}``.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from dealerlens import config


def _defaults() -> dict[str, str]:
    first, last = config.DEFAULT_BACKFILL
    return {"as_of": config.DEFAULT_AS_OF.isoformat(), "first": first.isoformat(), "last": last.isoformat()}


#: Packages holding reference SQL files.
SQL_PACKAGES = ("dealerlens.features.sql", "dealerlens.ingest.sql")


def _files() -> dict[str, object]:
    found = {}
    for package in SQL_PACKAGES:
        for path in resources.files(package).iterdir():
            if path.name.endswith(".sql"):
                found[path.name[:-4]] = path
    return found


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(_files())


def reference_sql(name: str, **params: object) -> str:
    """The reference SQL of ``name`` with its parameters filled in."""
    text = _files()[name].read_text()
    values = _defaults()
    values.update({k: config.as_date(v).isoformat() for k, v in params.items()})
    # A placeholder naming another job stands for that job's SQL, as a subquery.
    for other in set(Template.pattern.findall(text)) - {("", k, "", "") for k in values}:
        ref = other[1] or other[2]
        if ref in _files() and ref != name:
            values[ref] = reference_sql(ref, **params)
    return Template(text).substitute(values)
