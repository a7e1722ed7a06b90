"""DuckDB SQL stating what several reports return at their default parameters
(reporting date 2026-06-15).  Each file is named after the report it describes and is
used as an independent statement of the report in tests: it is run over the same
Parquet tables, registered as views under their table names."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
