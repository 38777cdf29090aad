"""Rule-based license detection using only built-in column expressions.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files" (2010). Text is split into sentences, license-related sentences are normalized
and mapped to IDs, and ordered rules map sequences of IDs to licenses.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.license_rules import LICENSE_KEYWORDS, RULES, SENTENCE_PATTERNS, TERMS
from starmill.llm.texts import sanitize_text

UNKNOWN = "Unknown"

# The period in the version abbreviation "v." is not a sentence boundary.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*+\n"
_NEGATION = " (?:not|never|no longer) (?:be |been )?(?:licensed|released|available|in the public) "
_LICENSE_MENTION = " (?:licensed?|copyright) "


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scan each full text and return ``doc_id``, ``sentence_ids``, ``licenses`` and ``terms``.

    ``licenses`` lists the distinct SPDX IDs in order of appearance. ``terms`` is their most
    restrictive category. If no license matches, it is ``reserved`` for "all rights reserved",
    ``unknown`` if there are other license sentences, and ``none`` otherwise, including for null or
    empty text. Rows are scanned independently without a shuffle, so null and duplicate IDs pass
    through.
    """
    lowercased = docs.select(
        F.col(id_col).alias("doc_id"), F.lower(sanitize_text(text_col)).alias("text")
    )
    candidates = F.filter(F.split("text", _SENTENCE_END), _has_license_keyword)
    sentences = F.when(
        _has_license_keyword(F.col("text")),
        F.transform(candidates, _normalize_sentence),
    )
    with_sentence_ids = lowercased.select(
        "doc_id",
        F.flatten(F.transform(sentences, _match_sentence_ids)).alias("sentence_ids"),
    )
    with_licenses = with_sentence_ids.withColumn(
        "licenses", _apply_rules(F.col("sentence_ids"))
    )
    empty_array = F.array().cast("array<string>")
    non_null_cols = {
        name: F.coalesce(name, empty_array) for name in ("sentence_ids", "licenses")
    }
    return with_licenses.withColumns(non_null_cols).withColumn(
        "terms", _classify_terms()
    )


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in LICENSE_KEYWORDS))


def _normalize_sentence(sentence: Column) -> Column:
    """Normalize spelling and collapse punctuation, comment markers and whitespace to one space."""
    sentence = F.regexp_replace(sentence, r"(?<=[0-9])\+", " or later")
    sentence = F.replace(sentence, F.lit("licence"), F.lit("license"))
    return F.regexp_replace(
        F.concat(F.lit(" "), sentence, F.lit(" ")), r"[^\p{L}0-9]+", " "
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Return matching sentence IDs in order. Headers often omit periods, so several may match."""
    matches = [
        F.struct(
            F.regexp_instr(sentence, F.lit(f" (?:{pattern}) ")).alias("place"),
            F.lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*matches), lambda match: match["place"] > 0)
    )["name"]
    has_match = sentence.rlike(f" (?:{'|'.join(SENTENCE_PATTERNS.values())}) ")
    return (
        F.when(has_match & ~sentence.rlike(_NEGATION), matched_ids)
        .when(sentence.rlike(_LICENSE_MENTION), F.array(F.lit(UNKNOWN)))
        .otherwise(F.array())
    )


def _apply_rules(sentence_ids: Column) -> Column:
    """Extract licenses by rewriting ``<sentence_id>`` sequences to ``[spdx_id]`` in rule order."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for spdx_id, _, required_ids in RULES:
        rule_sequence = "".join(
            f"<{sentence_id}>" for sentence_id in required_ids.split()
        )
        sequence = F.replace(sequence, F.lit(rule_sequence), F.lit(f"[{spdx_id}]"))
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.*?)\]")))


def _classify_terms() -> Column:
    terms_cases = [
        F.when(
            F.arrays_overlap("licenses", F.lit([n for n, t, _ in RULES if t == terms])),
            terms,
        )
        for terms in TERMS
    ]
    return F.coalesce(
        *terms_cases,
        F.when(F.array_contains("sentence_ids", "AllRightsReserved"), "reserved"),
        F.when(F.size("sentence_ids") > 0, "unknown"),
        F.lit("none"),
    )
