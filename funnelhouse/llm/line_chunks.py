"""Deduplicate blocks of lines across a corpus, such as footers, menus and quoted paragraphs.

Texts are split into overlapping chunks of whole lines: from each line, forwards and backwards, the
shortest span that meets the removal threshold. Chunk boundaries depend only on the chunk's own
lines, so a duplicate block is covered by duplicate chunks at any position. Chunks are counted by
hash, and only those with a repeated hash are compared byte by byte, so a hash collision adds work
but never causes data loss.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from funnelhouse.functions.columns import record
from funnelhouse.llm.corpus import materialize_and_free_shuffles
from funnelhouse.operators.joins import broadcast_if_small, join_skewed
from funnelhouse.operators.projections import with_columns_no_pushdown


@dataclass(frozen=True)
class ChunkingConfig:
    """Size thresholds for removing a duplicate block.

    A block is removed if it has at least `min_lines` non-blank lines, or if its non-blank lines
    total at least `paragraph_bytes`, which catches an unwrapped paragraph on a single line.
    """

    paragraph_bytes: int = 200
    min_lines: int = 2


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks, keeping the first occurrence by `doc_id` and position.

    Blank lines adjacent to a removed line are also removed. The first occurrence of any other line
    is preserved.

    Returns one row per input row: the struct `original` with all input columns, regardless of their
    names, the new `text`, `n_removed_chunks` and `n_removed_lines`.

    Null and empty texts are unchanged. Null ids sort last. Ties between rows with the same id are
    broken by hash, and among identical rows exactly one keeps its text.
    """
    rows = docs.selectExpr(
        "struct(*) AS original", "string(text) AS text", "xxhash64(doc_id, text) AS key"
    )
    candidates = materialize_and_free_shuffles(_suspects(_with_chunks(rows, config)))
    annotated_rows = materialize_and_free_shuffles(
        join_skewed(
            rows.drop("text"), broadcast_if_small(candidates), ["key"], "left"
        ).withColumn("row", monotonically_increasing_id())
    ).withColumn("text", col("original.text").cast("string"))
    candidate_rows = annotated_rows.filter("suspects IS NOT NULL")
    unchanged_rows = annotated_rows.filter("suspects IS NULL").select(
        "original", "text"
    )
    removals = materialize_and_free_shuffles(
        _aggregate_removals(
            _find_duplicate_chunks(_with_chunks(candidate_rows, config))
        )
    )

    def expand_to_adjacent_blanks(index: Column) -> Column:
        prev_nonblank = coalesce(get("filled", index - 1), lit(-1))
        next_nonblank = coalesce(get("filled", index + 1), size("lines"))
        return sequence(prev_nonblank + 1, next_nonblank - 1)

    removed_indices = flatten(transform("removed", expand_to_adjacent_blanks))
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), removed_indices
    )
    rows_with_lines = _with_lines(
        candidate_rows.join(broadcast_if_small(removals), "row", "left")
    )
    return (
        with_columns_no_pushdown(rows_with_lines, kept=retained_indices)
        .select(
            "original",
            coalesce(_join_lines(col("kept")), "text").alias("text"),
            "n_removed_chunks",
            (size("lines") - array_size("kept"))
            .cast("bigint")
            .alias("n_removed_lines"),
        )
        .unionByName(unchanged_rows, allowMissingColumns=True)
        .fillna(0, ["n_removed_chunks", "n_removed_lines"])
    )


def dedup_lines(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Apply `remove_repeated_chunks` and return the documents with their original columns.

    `n_chars`, if present, is updated to match the new text. Documents left blank by deduplication
    are dropped; documents that were already blank are kept.
    """
    is_unchanged = col("n_removed_chunks") == 0
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return (
        remove_repeated_chunks(docs, config)
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .select(
            inline(array(when(is_unchanged, col("original")).otherwise(updated_row)))
        )
    )


def _with_lines(rows: DataFrame) -> DataFrame:
    """Add `lines` and `filled`, the indices of the non-blank lines."""
    rows = with_columns_no_pushdown(rows, lines=split("text", "\n"))
    nonblank_indices = transform(
        "lines", lambda line, index: when(line.rlike(r"\S"), index)
    )
    return with_columns_no_pushdown(rows, filled=array_compact(nonblank_indices))


def _join_lines(places: Column) -> Column:
    return array_join(transform(places, lambda index: get("lines", index)), "\n")


def _with_chunks(rows: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Add `chunks` in document order, and `spans`: their `first` and `last` indices into `filled`."""
    max_lines = max(config.min_lines, 1)

    def pack_shortest_span(index: Column, direction: int) -> Column:
        """Pack a line's shortest qualifying span in one direction into an integer Spark can hash."""
        cumulative_sizes = accumulate(
            get("sizes", index + direction * offset) for offset in range(max_lines)
        )
        candidate_spans = (
            when(
                total_bytes
                >= (config.paragraph_bytes if offset < max_lines - 1 else 0),
                (index + min(direction * offset, 0)).cast("bigint") * max_lines
                + offset,
            )
            for offset, total_bytes in enumerate(cumulative_sizes)
        )
        return coalesce(*candidate_spans)

    def unpack_span(packed: Column) -> Column:
        first = (packed / max_lines).cast("int")
        return record(first=first, last=first + (packed % max_lines).cast("int"))

    def extract_chunk(span: Column) -> Column:
        return _join_lines(
            sequence(get("filled", span["first"]), get("filled", span["last"]))
        )

    line_sizes = transform("filled", lambda index: octet_length(get("lines", index)))
    rows = with_columns_no_pushdown(_with_lines(rows), sizes=line_sizes)
    packed_spans = array_union(
        transform("sizes", lambda _, index: pack_shortest_span(index, 1)),
        transform("sizes", lambda _, index: pack_shortest_span(index, -1)),
    )
    spans = transform(sort_array(array_compact(packed_spans)), unpack_span)
    rows = with_columns_no_pushdown(rows, spans=spans)
    return with_columns_no_pushdown(rows, chunks=transform("spans", extract_chunk))


def _suspects(chunked_rows: DataFrame) -> DataFrame:
    """Return candidate duplicates per row `key`: the indices of chunks with a repeated hash."""
    chunks = chunked_rows.select("key", posexplode("chunks").alias("place", "chunk"))
    hashes = materialize_and_free_shuffles(
        chunks.select("key", "place", xxhash64("chunk").alias("hash"))
    )
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1").select("hash")
    return (
        join_skewed(hashes, duplicate_hashes, ["hash"], "semi")
        .groupBy("key")
        .agg(collect_set("place").alias("suspects"))
    )


def _find_duplicate_chunks(chunked_rows: DataFrame) -> DataFrame:
    """Return the `row` and `span` of each candidate chunk that exactly matches an earlier one."""
    candidates = transform(
        "suspects",
        lambda index: record(
            place=index, chunk=get("chunks", index), span=get("spans", index)
        ),
    )
    position = struct(
        isnull("doc_id").alias("has_no_id"), "doc_id", "key", "row", "place"
    )
    chunks = materialize_and_free_shuffles(
        chunked_rows.select(
            "original.doc_id", "key", "row", candidates.alias("suspects")
        )
        .select("doc_id", "key", "row", inline("suspects"))
        .select("chunk", "span", position.alias("position"))
    )
    first_occurrences = chunks.groupBy("chunk").agg(F.min("position").alias("first"))
    return (
        join_skewed(chunks, first_occurrences, ["chunk"])
        .filter("position <> first")
        .select("position.row", "span")
    )


def _aggregate_removals(duplicates: DataFrame) -> DataFrame:
    """Aggregate by `row` into `n_removed_chunks` and `removed`, the lines' indices into `filled`."""
    covered_indices = flatten(collect_list(sequence("span.first", "span.last")))
    return duplicates.groupBy("row").agg(
        array_distinct(covered_indices).alias("removed"),
        count("*").cast("int").alias("n_removed_chunks"),
    )
