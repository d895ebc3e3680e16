"""Map the four raw lead sources to a common contact schema.

Besides the contact columns, each source mapping defines its lookup keys:

- `list_name`, `list_key`: the campaign list that must contain its campaign, if any;
- `acd_name`: the ACD name, for sources without `id_num_acd`;
- `origin_key`: the origin name;
- `dialled_number` (dialer only): a service number whose ACD overrides the contact's ACD.

The sources differ in which keys they trim and upper-case. Standardizing this would change which
leads match a master row, and so restate attributions that have already been reported.
"""

from pyspark.sql import DataFrame

from funnelhouse.functions.parsing import scale_down_id_sql

CONTACT_COLUMNS = """
    source_table id_easy_code id_prospect campaign_name dh_campaign_entry first_phone_contact
    second_phone_contact screen_phone_number third_criteria last_result
""".split()

# `source_table` values for inbound calls, outbound calls, dialer contacts and web forms.
SOURCE_TABLES = ("I", "O", "8", "J")

PHONE_COLUMNS = ("screen_phone_number", "first_phone_contact", "second_phone_contact")

# Call detail columns. Not used for attribution by contact code or prospect id.
CALL_DETAILS = (*PHONE_COLUMNS, "third_criteria", "last_result")

# Contact code 0 is the sentinel for an unknown person.
HAS_CONTACT_CODE = "id_easy_code <> 0"

# The dialer campaign for abandoned-call callbacks.
ABANDONED_CAMPAIGN = "SP_RcvAbandoned"

# A web form's profile number is the contact code followed by this many digits.
FORM_SUFFIX_DIGITS = 13

# The web origin. Falls back to the origin description when empty, but not when null.
_REPORTED_ORIGIN_SQL = "if(origeninternet = '', desorigen, origeninternet)"

_OPTIONAL_COLUMNS = {
    "id_prospect": "bigint",
    "id_num_acd": "bigint",
    "first_phone_contact": "string",
    "second_phone_contact": "string",
    "screen_phone_number": "string",
    "last_result": "string",
    "list_name": "string",
    "list_key": "string",
    "acd_name": "string",
}


def _build_column_mapping(**expressions: str) -> dict[str, str]:
    return {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in _OPTIONAL_COLUMNS.items()
    } | expressions


# The SQL expression for each contact column, by lead source.
SOURCE_COLUMN_MAPPINGS = {
    "inbound_calls": _build_column_mapping(
        source_table="'I'",
        id_easy_code="id_easycode",
        id_prospect="idprospecto",
        id_num_acd="idnumacd",
        campaign_name="bi_campana",
        dh_campaign_entry="fentradacampana",
        ds_origin=_REPORTED_ORIGIN_SQL,
        first_phone_contact="tfncontacto1",
        second_phone_contact="tfncontacto2",
        screen_phone_number="tfnpantalla",
        third_criteria="coalesce(fentradacampana, momento)",
        list_name="'calls'",
        list_key="bi_campana",
        origin_key=_REPORTED_ORIGIN_SQL,
    ),
    # Outbound calls reference their ACD by name instead of by id.
    "outbound_calls": _build_column_mapping(
        source_table="'O'",
        id_easy_code="id_easycode",
        campaign_name="bi_campana",
        dh_campaign_entry="ct_visita",
        ds_origin="ct_origen",
        first_phone_contact="ct_tfno_contacto1",
        second_phone_contact="ct_tfno_contacto2",
        third_criteria="coalesce(horaprimerallamada, moment)",
        list_name="'calls'",
        list_key="bi_campana",
        acd_name="upper(trim(ct_grupoacd))",
        origin_key="ct_origen",
    ),
    "dialer_contacts": _build_column_mapping(
        source_table="'8'",
        id_easy_code="perfildirectorio",
        id_prospect="idprospecto",
        id_num_acd="idnumacd",
        campaign_name="scampanacreacionprospecto",
        dh_campaign_entry="fentradacampana",
        ds_origin=_REPORTED_ORIGIN_SQL,
        first_phone_contact="tfncontacto1",
        second_phone_contact="tfncontacto2",
        screen_phone_number="tfnpantalla",
        third_criteria="fentradacampana",
        last_result="ultimoresult",
        list_name="'dialer'",
        list_key="campania",
        origin_key="upper(trim(desorigen))",
        dialled_number=f"if(campania = '{ABANDONED_CAMPAIGN}', tr_num_900, NULL)",
    ),
    # Web forms have no campaign list or ACD lookup.
    "web_forms": _build_column_mapping(
        source_table="'J'",
        id_easy_code=scale_down_id_sql("perfildirectorio", FORM_SUFFIX_DIGITS),
        campaign_name="descrct",
        dh_campaign_entry="fentradacampana",
        ds_origin="upper(trim(origeninternet))",
        screen_phone_number="tfnpantalla_e",
        third_criteria="fentradacampana",
        origin_key="upper(trim(origeninternet))",
    ),
}


def map_to_contacts(df: DataFrame, source: str) -> DataFrame:
    """Map a batch or streaming lead source to the common contact schema."""
    return df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in SOURCE_COLUMN_MAPPINGS[source].items())
    )
