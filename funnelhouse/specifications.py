"""Reference DuckDB statements that define the expected query results for the tests.

Each is stored in the `sql` folder next to its query's code. They favour clear correctness over
speed, using full sorts and cross products that the Spark jobs must avoid.

A statement can reference another by its file name. `<name>_before_<yyyymmdd>` evaluates that
statement over only the events loaded before the date. Similarly, the suffix `_with_next_masters`
overrides the master tables, and `_with_leads_before_<yyyymmdd>` filters the leads and profiles.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

from funnelhouse.sources.schemas import (
    CAMPAIGN_SOURCES,
    LEAD_SOURCES,
    MASTERS,
    SOURCE_SCHEMAS,
)

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_VARIANT_PATTERN = re.compile(
    r"(\w+?)_(before|with_leads_before|with_next_masters)_?(\d{8})?"
)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_specification(name: str) -> bool:
    """Return whether a reference statement with this name exists."""
    return name in _load_statements()


def specification(name: str) -> str:
    """Return the named statement with its dependencies as CTEs, so it reads only raw sources."""
    return _build_cte_query(name, _load_statements())


def _get_variant_overrides(variant: str, cutoff_date: str | None) -> dict[str, str]:
    """Return the statements that override a variant's inputs, keyed by table name."""
    cutoff = f"strptime('{cutoff_date}', '%Y%m%d')"
    if variant == "before":
        events_sql = _load_statements()["typed_events"]
        return {
            "typed_events": f"SELECT * FROM ({events_sql}) WHERE loaded_at < {cutoff}"
        }
    if variant == "with_leads_before":
        load_time = (
            "try_strptime(regexp_extract(proctime, '^[0-9]{14}'), '%Y%m%d%H%M%S')"
        )
        names = (*LEAD_SOURCES, *CAMPAIGN_SOURCES)
        return {
            name: f"SELECT * FROM main.{name} WHERE {load_time} < {cutoff}"
            for name in names
        }
    columns = {
        name: re.sub(r"(\w) \w+", r"\1", SOURCE_SCHEMAS[name]) for name in MASTERS
    }
    return {
        n: f"SELECT {columns[n]} FROM masters_next WHERE master_name = '{n}'"
        for n in MASTERS
    }


def _build_cte_query(name: str, statements: Mapping[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        if table in ctes:
            return
        if table in statements:
            for dependency in _TABLE_REFERENCE_PATTERN.findall(statements[table]):
                add_cte(dependency)
            ctes[table] = statements[table]
        elif variant := _VARIANT_PATTERN.fullmatch(table):
            overrides = _get_variant_overrides(variant[2], variant[3])
            ctes[table] = _build_cte_query(variant[1], {**statements, **overrides})

    if name not in statements:
        raise KeyError(name)
    add_cte(name)
    definitions = ",\n".join(f"{table} AS (\n{body})" for table, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}\n"
