"""Approximate contact metrics computed from fixed-size sketches merged across partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from funnelhouse.functions.text import normalize_text, not_blank
from funnelhouse.functions.times import truncate_to_month
from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.contacts import HAS_CONTACT_CODE
from funnelhouse.models.phones import explode_phones
from funnelhouse.operators.joins import broadcast_if_small
from funnelhouse.operators.sketches import aggregate_sketches
from funnelhouse.sources.scratch import materialize

# Sketches hold 2**14 entries, for a standard error below 1%.
_SKETCH_BITS = 14

# Target block size for the campaign self-join, which spreads the pairs across many tasks.
_CAMPAIGNS_PER_BLOCK = 32

# Track this many phone numbers per reported one so the top-k sketch misses no frequent number.
_TRACKED_PER_FREQUENT_PHONE = 10


def approx_contact_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count contacts and estimate distinct people per lead source and month, with 'ALL' totals.

    Totals are computed by merging the monthly sketches, so contacts are read and grouped only once.
    """
    contacts = (
        CallCenter(spark, source_dir)
        .contacts()
        .filter(f"{HAS_CONTACT_CODE} AND dh_campaign_entry IS NOT NULL")
        .withColumn("month", truncate_to_month("dh_campaign_entry"))
    )
    sketch_agg = hll_sketch_agg("id_easy_code", _SKETCH_BITS)
    reach = (
        aggregate_sketches(
            contacts, ["source_table", "month"], sketch_agg, hll_union_agg
        )
        .withColumn("month", date_format("month", "yyyy-MM"))
        .cube("source_table", "month")
        .agg(
            F.sum("count").alias("contacts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
        .fillna("ALL")
    )
    # A cube over empty input has no grand total row, so add one filled with zeros.
    return (
        reach.union(spark.sql("VALUES ('ALL', 'ALL', 0, 0)"))
        .groupBy("source_table", "month")
        .agg(*(F.sum(name).alias(name) for name in ("contacts", "people")))
    )


def approx_frequent_phones(
    spark: SparkSession, source_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Return the phone numbers that account for at least `1 / one_in` of all occurrences.

    A frequent-items sketch yields candidates that include every such number. A second pass counts
    only those candidates, so the long tail of rare numbers is never shuffled.
    """
    phones = explode_phones(CallCenter(spark, source_dir).contacts()).select("phone")
    max_items_tracked = _TRACKED_PER_FREQUENT_PHONE * one_in
    # Without a grouping key, an empty partition yields an empty sketch, which Spark cannot merge.
    top_k_sketch = aggregate_sketches(
        phones.withColumn("all", lit(True)),
        ["all"],
        expr(f"approx_top_k_accumulate(phone, {max_items_tracked:d})"),
        lambda sketch_col: expr(
            f"approx_top_k_combine({sketch_col}, {max_items_tracked:d})"
        ),
    )
    candidate_expr = (
        f"explode(approx_top_k_estimate(sketch, {2 * one_in:d}).item) AS candidate"
    )
    candidates = materialize(top_k_sketch.selectExpr(candidate_expr))
    counts = materialize(
        phones.join(broadcast_if_small(candidates), expr("phone = candidate"), "left")
        .groupBy("candidate")
        .agg(count("*").alias("occurrences"))
    )
    total = counts.agg(F.sum("occurrences")).scalar()
    return (
        counts.select(
            col("candidate").alias("phone"), "occurrences", total.alias("total")
        )
        .filter("phone IS NOT NULL")
        .filter(col("occurrences") * one_in >= col("total"))
    )


def approx_campaign_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of campaigns.

    Contacts are first aggregated to one sketch per campaign, so only the sketches are self-joined.
    """
    contacts = (
        CallCenter(spark, source_dir)
        .contacts()
        .filter(expr(HAS_CONTACT_CODE) & not_blank("campaign_name"))
        .withColumn("campaign", normalize_text("campaign_name"))
    )
    sketch_agg = theta_sketch_agg("id_easy_code", _SKETCH_BITS)
    campaign_sketches = materialize(
        aggregate_sketches(
            contacts,
            ["campaign"],
            sketch_agg,
            lambda s: theta_union_agg(s, _SKETCH_BITS),
        )
    )
    num_blocks = campaign_sketches.count() // _CAMPAIGNS_PER_BLOCK + 1

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return campaign_sketches.selectExpr(
            f"campaign AS campaign_{suffix}",
            f"sketch AS audience_{suffix}",
            f"pmod(hash(campaign), {num_blocks}) AS block_{suffix}",
            f"explode(sequence(0, {num_blocks - 1})) AS block_{other_suffix}",
        ).repartition(num_blocks**2, "block_a", "block_b")

    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", _SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("shuffle_hash"), ["block_a", "block_b"])
        .filter("campaign_a < campaign_b")
        .select(
            "campaign_a",
            "campaign_b",
            union_size.alias("people_either"),
            least(intersection_size, union_size).alias("people_both"),
        )
    )
