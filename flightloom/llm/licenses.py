"""A licence scan by sentence rules, made only of built-in expressions and without a shuffle.

A text is cut into sentences. Those with a legal cue are normalised and mapped to the identifiers of
known licence sentences, and the sequence of identifiers is matched against ordered rules.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from flightloom.llm.license_rules import (
    KEYWORD_PATTERN,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)

# A single line break ends no sentence, because notices are wrapped, and neither does the stop in "v. 2.0".
SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)\s|\n[^\n\p{L}\p{N}]*+\n"
NOT_NEGATED_PATTERN = r"(?<!\bnot )(?<!\bnever )(?<!\bno longer )(?<!n t )"
UNKNOWN = "unknown"
LICENSE_MENTION_PATTERN = (
    r"\b(?:licensed under|under the .{0,60}license|spdx license identifier)\b"
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = LICENSE_RULES,
    cues: str = KEYWORD_PATTERN,
) -> DataFrame:
    """For each row: ``doc_id``, ``status``, ``licenses``, ``sentence_ids`` and ``unmatched_ids``.

    - ``licenses``: the SPDX names of the rules that match, each once, in reading order.
    - ``sentence_ids``: the known sentences in reading order. One that is about licensing but is not
      known, or is denied as in "not licensed under", is ``unknown``.
    - ``unmatched_ids``: those of them that no rule took.
    - ``status``: ``none`` without such sentences, ``review`` if any is unmatched, otherwise ``recognised``.

    Each whole text is scanned on its own, whatever its ``doc_id``. A null or empty text has the status
    ``none`` and empty lists. If two rules fit the same sentences, the earlier wins. No rows give no rows.
    """
    legal = F.filter(
        split("text", SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(f"(?i){cues}"),
    )
    ids = flatten(
        transform(
            transform(legal, normalise),
            lambda sentence: _match_sentence_ids(sentence, sentences),
        )
    )
    found = when(col("text").rlike(f"(?i){cues}"), ids).otherwise(array())
    identified = docs.select("doc_id", found.alias("sentence_ids"))
    has_sentences = size("sentence_ids") > 0
    matched = identified.withColumn(
        "matched",
        when(has_sentences, _apply_rules("sentence_ids", rules)).otherwise(""),
    )
    status = (
        when(~has_sentences, "none")
        .when(col("matched").contains("<"), "review")
        .otherwise("recognised")
    )
    return matched.select(
        "doc_id",
        status.alias("status"),
        array_distinct(regexp_extract_all("matched", lit(r"\[(.+?)\]"))).alias(
            "licenses"
        ),
        "sentence_ids",
        regexp_extract_all("matched", lit("<(.+?)>")).alias("unmatched_ids"),
    )


def normalise(sentence: Column) -> Column:
    """Lower-case words between single spaces, in American spelling. Of all punctuation, only dots in numbers stay."""
    without_stops = regexp_replace(lower(sentence), r"(?<!\d)\.|\.(?!\d)", " ")
    words = regexp_replace(without_stops, r"[^\p{L}\p{N}.]+", " ")
    return trim(replace(words, lit("licenc"), lit("licens")))


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """The identifiers in a normalised sentence. There can be several, as list items often lack a full stop."""

    def identifier(wording: Column) -> Column:
        return coalesce(
            *(
                when(wording.rlike(f"^(?:{known})$"), name)
                for name, known in sentences.items()
            )
        )

    any_known = rf"\b{NOT_NEGATED_PATTERN}(?:{'|'.join(sentences.values())})\b"
    known = transform(regexp_extract_all(sentence, lit(any_known), 0), identifier)
    is_unknown = sentence.rlike(LICENSE_MENTION_PATTERN) & ~sentence.rlike(any_known)
    return when(is_unknown, array(lit(UNKNOWN))).otherwise(known)


def _apply_rules(ids: str, rules: Sequence[tuple[str, str]]) -> Column:
    """The sequence as ``<id><id>...``, with the sentences that a rule takes replaced by ``[its licence]``."""

    def pattern(rule: str) -> str:
        return "".join(
            f"(?:<{re.escape(step.rstrip('?'))}>){'?' * step.endswith('?')}"
            for step in rule.split()
        )

    steps = array(
        *(array(lit(pattern(rule)), lit(f"[{name}]")) for name, rule in rules)
    )
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    return aggregate(
        steps, sequence, lambda so_far, step: regexp_replace(so_far, step[0], step[1])
    )
