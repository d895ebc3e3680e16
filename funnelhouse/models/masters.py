"""Effective-dated master tables: ACDs (phone routing lines) and origins (web sources)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from funnelhouse.functions.parsing import parse_id_sql
from funnelhouse.operators.merging import union_all

ROUTING_COLUMNS = """
    kind id_acd name acd_code phone_number source_esp source_cdm source_subcategory channel
    channel_cdm company_name ds_campaign_type dt_start dt_end
""".split()

VALIDITY_EXPRS = (
    "CAST(fecha_inicio AS date) AS dt_start",
    "CAST(fecha_fin AS date) AS dt_end",
)

_SHARED_ATTRIBUTE_EXPRS = (
    "medio AS source_esp",
    "medio_cdm AS source_cdm",
    "clasificacion_submedio AS source_subcategory",
    "canal AS channel",
    "trim(canal_cdm) AS channel_cdm",
    "ds_tipologia_campana AS ds_campaign_type",
)

ACD_PERIOD_EXPRS = (
    "'acd' AS kind",
    f"{parse_id_sql('idacd')} AS id_acd",
    "nombre AS name",
    "upper(trim(desacd)) AS acd_code",
    "upper(tlf) AS phone_number",
    "empresa AS company_name",
    *_SHARED_ATTRIBUTE_EXPRS,
    *VALIDITY_EXPRS,
)
ORIGIN_PERIOD_EXPRS = (
    "'origin' AS kind",
    "upper(trim(origen)) AS name",
    "compania AS company_name",
    *_SHARED_ATTRIBUTE_EXPRS,
    *VALIDITY_EXPRS,
)
IS_VALID_ORIGIN = "origen IS NOT NULL AND canal IS NOT NULL"


def build_acd_periods(acd_master: DataFrame) -> DataFrame:
    """Return validity periods of ACDs with a valid id. Duplicates are kept and fan out in joins."""
    return acd_master.selectExpr(*ACD_PERIOD_EXPRS).filter("id_acd IS NOT NULL")


def build_origin_periods(origin_master: DataFrame) -> DataFrame:
    """Return the distinct validity periods of origins that have a name and a channel."""
    return (
        origin_master.filter(IS_VALID_ORIGIN)
        .selectExpr(*ORIGIN_PERIOD_EXPRS)
        .distinct()
    )


def union_routing_periods(acds: DataFrame, origins: DataFrame) -> DataFrame:
    """Union ACD and origin periods into a common schema, with `kind` as the discriminator."""
    return union_all([acds, origins]).select(*ROUTING_COLUMNS)


def fill_null_end_dates(master: DataFrame) -> DataFrame:
    """Fill null end dates in a raw master table or campaign list with 9999-12-31 (open-ended)."""
    max_end_date = expr("TIMESTAMP_NTZ '9999-12-31 00:00:00'")
    return master.withColumn("fecha_fin", coalesce("fecha_fin", max_end_date))
