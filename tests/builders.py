"""Builders for small test inputs. All IDs, names and phone numbers in the tests are synthetic."""

import itertools
import json
import re
import uuid
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq

from funnelhouse.sources.filesystem import create_marker
from funnelhouse.sources.readers import source_path
from funnelhouse.sources.schemas import ALL_SCHEMAS, MASTERS

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,0)": pa.decimal128(38, 0),
}
_event_ids = itertools.count(1)

parse_timestamp = datetime.fromisoformat


def make_arrow_table(ddl, rows):
    """Build an Arrow table from tuples or dicts. Omitted keys are null; timestamps may be ISO strings."""
    columns = re.findall(r"(\w+) (\w+(?:\(38,0\))?)", ddl)
    names = [name for name, _ in columns]
    records = [
        dict(row) if isinstance(row, dict) else dict(zip(names, row)) for row in rows
    ]
    for record in records:
        assert set(record) <= set(names), record
        for name, dtype in columns:
            if dtype == "timestamp_ntz" and isinstance(record.get(name), str):
                record[name] = parse_timestamp(record[name])
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in columns])
    )


def make_dataframe(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_sources(source_dir, tables, next_masters=None):
    assert set(tables) <= set(ALL_SCHEMAS)
    for name, ddl in ALL_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])),
            source_path(str(source_dir), name),
        )
    next_master_tables = [
        make_arrow_table(
            f"master_name string, {ALL_SCHEMAS[name]}",
            _tag_master_rows(name, next_masters or {}),
        )
        for name in MASTERS
    ]
    combined_table = pa.concat_tables(next_master_tables, promote_options="default")
    pq.write_table(combined_table, source_path(str(source_dir), "masters_next"))
    return str(source_dir)


def _tag_master_rows(master_name, rows_by_master):
    return [
        {"master_name": master_name, **row}
        for row in rows_by_master.get(master_name, [])
    ]


def deliver(source_dir, name, rows, subdir=""):
    """Append a Parquet file to a directory-based source."""
    target_dir = Path(source_path(str(source_dir), name), subdir)
    target_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(ALL_SCHEMAS[name], rows), target_dir / "_unfinished"
    )
    (target_dir / "_unfinished").rename(target_dir / f"{uuid.uuid4()}.parquet")


def make_event(
    feed, prospect, time, center=None, owner=None, loaded="20240101000000", **columns
):
    """Build a raw event with a unique ID. By default, each prospect has its own opportunity."""
    ownership = {"ownerUserId": owner, "costCenter": center}
    return {
        "event_id": next(_event_ids),
        "feed": feed,
        "number_integration_id": None if prospect is None else str(prospect),
        "opportunity_number": f"OP-{prospect}",
        "event_datetime": time,
        "creation_datetime": time,
        "ownership": json.dumps(ownership),
        "proctime": loaded,
        **columns,
    }


def make_contact_profile(code):
    """Build the `integrations` JSON for a created event with the given contact code."""
    return json.dumps({"altitudeContactProfile": {"id": code}})


def prospect(number, code=None, time="2024-06-01 12:00", **columns):
    """Build a prospect's created event that passes all filters, unless overridden by `columns`."""
    defaults = {"center": "101", "owner": "ana", "acd_description": "restd 1"}
    defaults |= {"campaign_standard": "web", "integrations": make_contact_profile(code)}
    return make_event("created", number, time, **defaults | columns)


def _make_validity_period(label, start, end):
    attributes = ("medio", "medio_cdm", "canal", "canal_cdm", "ds_tipologia_campana")
    return {"fecha_inicio": start, "fecha_fin": end, **dict.fromkeys(attributes, label)}


def acd(number, label, start="2020-01-01", end="2030-01-01", **columns):
    """Build an ACD row named 'RESTD <number>' with all marketing attributes set to `label`."""
    identifiers = {
        "idacd": str(number),
        "desacd": str(number),
        "nombre": f"RESTD {number}",
    }
    return {
        **identifiers,
        "empresa": label,
        **_make_validity_period(label, start, end),
        **columns,
    }


def make_origin(name, label, start="2020-01-01", end="2030-01-01", **columns):
    """Build an origin row with all marketing attributes set to `label`."""
    return {
        "origen": name,
        "compania": label,
        **_make_validity_period(label, start, end),
        **columns,
    }


def make_inbound_call(code, time, acd_id, **columns):
    """Build an inbound call for the campaign marked as in scope in `CAMPAIGN_LISTS`."""
    routing = {"idnumacd": acd_id, "bi_campana": "Spring"}
    return {"id_easycode": code, "fentradacampana": time, **routing, **columns}


CAMPAIGN_LISTS = [
    {"list_name": "calls", "campana": "Spring", "in_scope": 1},
    *(
        {
            "list_name": "dialer",
            "campana": campaign,
            "linea_de_negocio": "Contact Center",
            "fecha_inicio": "2020-01-01",
            "fecha_fin": "2030-01-01",
        }
        for campaign in ("Spring", "SP_RcvAbandoned")
    ),
]


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing the library's exception handlers."""


def _inject_commit_failure(table_name, error, commits):
    def create_marker_with_failure(spark, marker_path, text):
        should_fail = Path(marker_path).parents[1].name.startswith(table_name)
        if commits or not should_fail:
            create_marker(spark, marker_path, text)
        if should_fail:
            raise error

    return patch("funnelhouse.sources.tables.create_marker", create_marker_with_failure)


def fail_before_commit(table_name, error=SimulatedCrash):
    """Make writes to a table fail after the data is written but before it is committed."""
    return _inject_commit_failure(table_name, error, commits=False)


def fail_after_commit(table_name, error=SimulatedCrash):
    """Make writes to a table fail immediately after they are committed."""
    return _inject_commit_failure(table_name, error, commits=True)
