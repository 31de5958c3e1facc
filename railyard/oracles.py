"""Reference SQL of the jobs whose result plain SQL can state.

Each statement lives in a ``.sql`` file beside the job's code and reads the
raw tables as views named ``export_lines``, ``line_file_lines``,
``planner_responses`` and ``route_type_lookup``.  Tests run them with DuckDB
and compare with the Spark jobs.  Those that don't start with
WITH read the parsed table files and continue ``kept_records.sql``.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("railyard.sources", "railyard.plans")


def _load() -> dict[str, str]:
    opening = (resources.files("railyard") / "kept_records.sql").read_text(encoding="utf-8")
    out = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                text = entry.read_text(encoding="utf-8")
                body = text.split("\n", 1)[1].lstrip()  # after the comment that names the result
                out[entry.name[: -len(".sql")]] = text if body.startswith("WITH") else opening + body
    return out


ORACLE_SQL = _load()
