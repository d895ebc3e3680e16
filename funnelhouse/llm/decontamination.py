"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from funnelhouse.functions.columns import record
from funnelhouse.llm.corpus import materialize_and_free_shuffles, exclude_documents
from funnelhouse.llm.positional_index import (
    build_index,
    get_indexed_documents,
    search_index,
)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Index the documents, search them for benchmark items, and flag contaminated documents.

    A word is a hit if it falls within a match; see `search_index` for `window` and `slop`. Returns
    `doc_id`, `n_words`, `n_hit`, the sorted matching `item_ids`, the `passages` (`start`, `end`)
    and `contaminated`, which is true if `n_hit` is nonzero and at least `min_percent` of `n_words`.

    Every input row produces one output row, including duplicates and rows with a null id. Null or
    empty text has no words and is not contaminated. Duplicate benchmark items count once. An item
    with a null id contributes hits but is omitted from `item_ids`. Other columns are ignored.
    """
    index = materialize_and_free_shuffles(build_index(docs))
    hits = (
        search_index(index, benchmark, window, slop)
        .groupBy("segment", "slot")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set(struct("start", "end"))).alias("passages"),
        )
        .withColumn("n_hit", _count_covered_words(col("passages")))
    )
    n_hit = zeroifnull("n_hit")
    return (
        get_indexed_documents(index)
        .join(hits, ["segment", "slot"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            *(coalesce(name, array()).alias(name) for name in ("item_ids", "passages")),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop documents flagged by `detect_contamination`, preserving all other rows and columns.

    If any row is contaminated, all rows with the same id are dropped.
    """
    return exclude_documents(
        docs,
        detect_contamination(docs, benchmark, **match_options).filter("contaminated"),
    )


def _count_covered_words(sorted_passages: Column) -> Column:
    def merge_passage(acc: Column, passage: Column) -> Column:
        end = greatest(acc["end"], passage["end"])
        newly_covered = end - greatest(acc["end"], passage["start"])
        return record(words=acc["words"] + newly_covered, end=end)

    zero = lit(0).cast("bigint")
    return aggregate(sorted_passages, record(words=zero, end=zero), merge_passage)[
        "words"
    ]
