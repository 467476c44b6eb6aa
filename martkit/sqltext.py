"""Load the DuckDB statements kept beside the jobs as independent statements of their results.

Each ``.sql`` file computes, from the raw tables registered as views under their own names, what
the job of the same name returns. Parameters appear as ``:name`` and are replaced by literals.
"""

from __future__ import annotations

from importlib import resources

DEFAULT_PARAMS = {"run_ts": "TIMESTAMP '2025-01-01 00:00:00'"}


def statement(package: str, name: str, **params) -> str:
    """Text of ``<package>/<name>.sql`` with ``:param`` placeholders filled in."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    values = {**DEFAULT_PARAMS, **params}
    for key in sorted(values, key=len, reverse=True):
        text = text.replace(f":{key}", str(values[key]))
    return text
