"""Reports on the closing reasons of lost prospects."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    struct,
    substring_index,
    when,
)

from funnelhouse.functions.columns import ColumnOrName, safe_divide
from funnelhouse.functions.text import normalize_text, not_blank, normalize_words
from funnelhouse.models.staging import Staging
from funnelhouse.operators.joins import join_skewed
from funnelhouse.operators.ranking import first_per_key, top_n_per_key
from funnelhouse.sources.scratch import materialize

# Whole-word keywords for each loss theme, in unaccented upper case. The first match wins.
LOSS_THEMES = {
    "DUPLICATE": ("DUPLICADO", "REPETIDO", "MERGED", "OVERLAP"),
    "CANCELLED INTERNALLY": ("ANULADO", "CANCELADO"),
    "ENTERED BY MISTAKE": ("ERROR", "EQUIVOCACION", "EQUIVOCADO"),
    "CHOSE A COMPETITOR": ("OTRA OFERTA", "OTRA EMPRESA", "COMPETENCIA"),
    "PRICE": ("PRECIO", "CARO", "CUOTA", "PRESUPUESTO"),
    "UNREACHABLE": ("NO LOCALIZADO", "ILOCALIZABLE", "NO CONTESTA", "NO RESPONDE"),
    "NOT INTERESTED": ("SIN INTERES", "NO INTERESA", "NO INTERESADO", "NO LE INTERESA"),
    "PREMISES NOT READY": ("OBRA", "REFORMA"),
    "OUTSIDE SERVICE AREA": ("FUERA DE ZONA", "SIN COBERTURA"),
}
UNEXPLAINED_THEME = "UNEXPLAINED"

# Matches Spanish plural suffixes and participle gender suffixes. The lookbehinds enforce a minimum
# stem length so that short words stay intact.
_INFLECTION_PATTERN = (
    r"(?:(?<=[A-Z]{2}[AI]D)[AO]S?|(?<=[A-Z]{3}[DLNR])ES|(?<=[A-Z]{3}[AEO])S)\b"
)


def _extract_stated_reason(reason: ColumnOrName) -> Column:
    """Return the normalized closing reason without the free text after its first colon."""
    return normalize_text(substring_index(reason, ":", 1))


def _stem_words(words: ColumnOrName) -> Column:
    return regexp_replace(words, _INFLECTION_PATTERN, "")


def closing_reason_ranking(
    spark: SparkSession, source_dir: str, places: int = 5
) -> DataFrame:
    """Return each cost centre's most frequent loss reasons, with their share of its losses."""
    # Wrap the cost centre in a struct to make the join to the totals null-safe.
    reason_counts = (
        Staging.over(spark, source_dir)
        .state("cost_center", "closing_reason", "prospect_status")
        .withColumn("reason", _extract_stated_reason("closing_reason"))
        .filter("prospect_status <> 'INSTALLED' AND reason <> ''")
        .groupBy(struct("cost_center").alias("center"), "reason")
        .agg(count("*").alias("prospects"))
    )
    reason_counts = materialize(reason_counts)
    totals = reason_counts.groupBy("center").agg(F.sum("prospects").alias("lost"))
    return (
        top_n_per_key(reason_counts, ["center"], [desc("prospects"), "reason"], places)
        .join(totals, "center")
        .withColumn("share", safe_divide("prospects", "lost"))
        .select("center.cost_center", "place", "reason", "prospects", "share")
    )


def closing_reason_grouping(
    spark: SparkSession,
    source_dir: str,
    themes: Mapping[str, Sequence[str]] = LOSS_THEMES,
) -> DataFrame:
    """Assign a theme to each distinct closing reason and count closures per reason and theme.

    Keywords are matched against the stated reason first, then against the free text after it.
    Reasons that match no keyword form new themes: those with the same words, ignoring order,
    case, accents and inflection, are grouped under their most common wording.
    """

    def match_theme(words: Column) -> Column:
        patterns = {
            theme: re.sub(_INFLECTION_PATTERN, "", "|".join(keywords))
            for theme, keywords in themes.items()
        }
        stems = _stem_words(words)
        return coalesce(
            *(when(stems.rlike(rf"\b(?:{p})\b"), t) for t, p in patterns.items())
        )

    full_text = normalize_words("change_reason")
    wording = coalesce(
        nullif(normalize_words(_extract_stated_reason("change_reason")), lit("")),
        nullif(full_text, lit("")),
        lit(UNEXPLAINED_THEME),
    )
    stems = split(_stem_words("wording"), " ")
    reasons = materialize(
        Staging.over(spark, source_dir)
        .events.filter((col("feed") == "closed") & not_blank("change_reason"))
        .groupBy("change_reason")
        .agg(count_distinct("event_id").alias("closures"))
        .withColumn("wording", wording)
        .withColumn(
            "known_theme", coalesce(match_theme(col("wording")), match_theme(full_text))
        )
        .withColumn("stems", array_join(array_sort(array_distinct(stems)), " "))
        .withColumn("family", coalesce("known_theme", lower("stems")))
    )
    wording_counts = reasons.groupBy(
        "family", coalesce("known_theme", "wording").alias("theme")
    ).agg(F.sum("closures").alias("uses"))
    theme_names = first_per_key(wording_counts, ["family"], [desc("uses"), "theme"])
    theme_totals = theme_names.join(
        wording_counts.groupBy("family").agg(F.sum("uses").alias("theme_closures")),
        "family",
    )
    return join_skewed(reasons, theme_totals, ["family"]).select(
        "change_reason", "wording", "theme", "closures", "theme_closures"
    )
