"""License detection by sentence matching, using only built-in functions and no shuffle.

A text is split into sentences, each normalised sentence is mapped to the ids of the license sentences it matches,
and the sequence of ids is matched against ordered rules (German et al., "A sentence-matching method
for automatic license identification of source code files", 2010).
"""

import functools
import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.documents import document_id, document_text
from beatbook.llm.license_rules import CATALOG, LicenseCatalog, LicenseRule

# Placeholder id for a run of unknown sentences. No rule references it, so a match can never span it.
_OTHER = "Other"

# A sentence ends at terminal punctuation (except after an abbreviation) or at a line without words.
# A license tag runs to the end of its line and is split from the surrounding text.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?:v|inc|ltd|co|corp)\.)[\"')]*\s|\n[^\p{L}\p{N}\n]*\n"
)
_LICENSE_TAG_PATTERN = r"(?m)(?:spdx-|^)licen[cs]e(?:-identifier)?:.*"


def scan_licenses(documents: DataFrame, catalog: LicenseCatalog = CATALOG) -> DataFrame:
    """Return ``doc_id``, ``license``, its ``category``, all matched ``licenses`` and ``sentence_ids`` for each row.

    Rules are applied in catalog order and consume the sentences they match, so a license text does not also match
    a shorter license that it contains. ``licenses`` follows that order and ``license`` is its first element.
    Matching ignores case, punctuation, comment markers and line wrapping. Mentioning a license without applying it,
    as in "not licensed under", does not match.

    If no license is found, including for null or empty text, ``license`` and ``category`` are null and ``licenses``
    is empty. Duplicate rows get the same result, null ids are preserved, and other columns are ignored.
    """
    text = F.col("text")
    sentences = F.split(
        F.regexp_replace(text, _LICENSE_TAG_PATTERN, "\n\n$0\n\n"),
        _SENTENCE_END_PATTERN,
    )
    # Drop fragments without two consecutive letters, which are just clause numbers.
    normalised = F.transform(
        F.filter(sentences, lambda fragment: fragment.rlike(r"\p{L}{2}")), _normalise
    )
    sentence_ids = F.array_join(
        F.transform(
            normalised, lambda sentence: _match_sentence_ids(sentence, catalog)
        ),
        "",
    )
    sequence = F.when(_has_keyword(text, catalog), sentence_ids).otherwise("")

    # Exploding a single-element array stops the optimiser from re-evaluating the sequence for each reference.
    sequences_df = documents.select(
        document_id(), F.lower(document_text()).alias("text")
    ).select(
        "doc_id",
        F.explode(
            F.array(F.regexp_replace(sequence, f"(?:<{_OTHER}>)++", f"<{_OTHER}>"))
        ).alias("sequence"),
    )
    matched_df = sequences_df.withColumn(
        "rules", _match_rules(F.col("sequence"), catalog.rules)
    )
    known_ids = F.array_remove(
        F.regexp_extract_all("sequence", F.lit("<([^>]+)>")), _OTHER
    )
    return matched_df.select(
        "doc_id",
        F.get("rules.license", 0).alias("license"),
        F.get("rules.category", 0).alias("category"),
        F.array_distinct("rules.license").alias("licenses"),
        known_ids.alias("sentence_ids"),
    )


def _normalise(sentence: Column) -> Column:
    return F.replace(
        F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " ")),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _has_keyword(text: Column, catalog: LicenseCatalog) -> Column:
    """Check for any catalog keyword, a cheap prefilter that skips regex matching for most texts and sentences."""
    return functools.reduce(
        operator.or_, (text.contains(keyword) for keyword in catalog.keywords)
    )


def _match_sentence_ids(sentence: Column, catalog: LicenseCatalog) -> Column:
    """Return an ``<id>`` tag for each known sentence or clause in ``sentence``, ordered by start position."""
    matches = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
            F.lit(f"<{name}>").alias("name"),
        )
        for name, pattern in catalog.sentences.items()
    ]
    tags = F.array_join(
        F.sort_array(F.filter(F.array(*matches), lambda match: match["at"] > 0))[
            "name"
        ],
        "",
    )
    other_tag = f"<{_OTHER}>"
    return F.when(
        _has_keyword(sentence, catalog), F.regexp_replace(tags, "^$", other_tag)
    ).otherwise(other_tag)


def _match_rules(sequence: Column, rules: list[LicenseRule]) -> Column:
    """Return the ``license`` and ``category`` of each matching rule. Each match is replaced by its rule's index."""
    for index, rule in enumerate(rules):
        patterns = [
            f"(?:<{re.escape(term.rstrip('?'))}>){'?' * term.endswith('?')}"
            for term in rule.sequence.split()
        ]
        sequence = F.regexp_replace(sequence, "".join(patterns), f"[{index}]")
    indices = F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(sequence, F.lit(r"\[(\d+)\]")).cast("array<int>")
        )
    )
    rule_lookup = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(rule.category).alias("category"),
            )
            for rule in rules
        )
    )
    return F.transform(indices, lambda index: F.get(rule_lookup, index))
