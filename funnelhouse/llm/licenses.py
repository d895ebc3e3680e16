"""Sentence-based licence detection using only built-in column functions.

Each text is split into sentences. Those with legal keywords are normalised and mapped to the ids of
known licence sentences, and the id sequence is matched against ordered rules (German, Manabe and
Inoue 2010). All processing is per row, so no shuffle is needed.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    split,
    transform,
    when,
)

from funnelhouse.functions.columns import record
from funnelhouse.llm.corpus import select_id_and_text
from funnelhouse.llm.license_rules import (
    SENTENCE_PATTERNS,
    LEGAL_KEYWORDS,
    RULES,
    USAGE_CATEGORIES,
    LicenseRule,
)
from funnelhouse.operators.projections import with_columns_no_pushdown

# A sentence ends at terminal punctuation (except in "v. 2.0") or at a line that is blank or has only
# comment markers. A single line break is not a boundary, because licence headers are wrapped.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r#*/;%-]*+\n"
_NEGATED_GRANT_PATTERN = (
    " (?:not|never|no longer) (?:licensed|released|distributed|available) under .*"
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Detect the licences declared anywhere in each document. Returns `doc_id` and:

    - `licenses`: sorted SPDX identifiers, unversioned if the text specifies no version;
    - `usage`: the most restrictive of their `USAGE_CATEGORIES`. If no rule matches, it is
      'unrecognised' when the text mentions a licence, and 'none' otherwise;
    - `sentence_ids`: the matched sentence ids in document order, as evidence.

    Each input row produces one output row, even if it is a duplicate or has a null id. A null or
    empty text has no licences and the usage 'none'. Other columns are ignored.
    """
    # A keyword's first word appears verbatim in the text, so most sentences can skip normalisation.
    keyword_prefixes = list(
        dict.fromkeys(keyword.strip().partition(" ")[0] for keyword in cues)
    )
    keyword_pattern = "|".join(map(re.escape, cues))

    def is_legal_sentence(sentence: Column) -> Column:
        has_keyword = _contains_keyword(sentence, cues) | _normalize_sentence(
            sentence
        ).rlike(keyword_pattern)
        return _contains_keyword(sentence, keyword_prefixes) & has_keyword

    lowercased = select_id_and_text(docs).withColumn("text", lower("text"))
    legal_sentences = F.filter(split("text", _SENTENCE_END_PATTERN), is_legal_sentence)
    normalized = when(
        _contains_keyword(col("text"), keyword_prefixes),
        transform(legal_sentences, _normalize_sentence),
    )
    df = with_columns_no_pushdown(lowercased, legal=coalesce(normalized, array()))
    sentence_ids = flatten(
        transform(
            "legal", lambda sentence: _match_sentence_ids(sentence, sentence_patterns)
        )
    )
    df = with_columns_no_pushdown(df, sentence_ids=sentence_ids)
    df = with_columns_no_pushdown(df, found=_match_rules(col("sentence_ids"), rules))

    mentions_license = exists(
        "legal", lambda sentence: sentence.rlike(" license[ds]? ")
    )
    fallback_usage = when(mentions_license, "unrecognised").otherwise("none")
    return df.select(
        "doc_id",
        sort_array(array_distinct("found.license")).alias("licenses"),
        coalesce(
            get(lit(list(USAGE_CATEGORIES)), array_max("found.rank")), fallback_usage
        ).alias("usage"),
        "sentence_ids",
    )


def _contains_keyword(text: Column, cues: Sequence[str]) -> Column:
    return reduce(operator.or_, map(text.contains, cues))


def _normalize_sentence(sentence: Column) -> Column:
    """Reduce a sentence to space-padded words, respell "licence", and mask negated grants."""
    words = regexp_replace(concat(lit(" "), sentence, lit(" ")), "[^a-z0-9]+", " ")
    normalized = replace(words, lit("licenc"), lit("licens"))
    return regexp_replace(normalized, _NEGATED_GRANT_PATTERN, " denied license ")


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids of all patterns that match the sentence, ordered by match position."""
    matches = (
        record(
            place=regexp_instr(sentence, lit(f" (?:{pattern}) ")), id=lit(sentence_id)
        )
        for sentence_id, pattern in sentence_patterns.items()
    )
    return sort_array(F.filter(array(*matches), lambda match: match["place"] > 0))["id"]


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules. Each rule sees only the ids that earlier rules haven't consumed."""
    rule_array = array(
        *(
            record(
                license=lit(rule.license),
                rank=lit(USAGE_CATEGORIES.index(rule.usage)),
                pattern=lit(_sequence_pattern(rule.sentences)),
            )
            for rule in rules
        )
    )
    no_matches = array().cast(
        "array<struct<license: string, rank: int, pattern: string>>"
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = record(
            left=regexp_replace(state["left"], rule["pattern"], lit("<>")),
            found=array_append(state["found"], rule),
        )
        return when(rlike(state["left"], rule["pattern"]), next_state).otherwise(state)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    final_state = aggregate(
        rule_array, record(left=sequence, found=no_matches), apply_rule
    )
    return when(size(sentence_ids) > 0, final_state["found"]).otherwise(no_matches)


def _sequence_pattern(sentence_ids: str) -> str:
    id_patterns = (
        f"(?:<{re.escape(sentence_id.removesuffix('?'))}>){'?' * sentence_id.endswith('?')}"
        for sentence_id in sentence_ids.split()
    )
    # "All rights reserved" in a licence notice's copyright line doesn't count as a separate licence.
    return "(?:<copyright><all_rights_reserved>)?" + "".join(id_patterns)
