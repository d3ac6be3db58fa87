"""Recognize licences by their sentences (German, Manabe and Inoue, 2010), with built-in functions only.

A text is split into sentences, each is normalized and mapped to the identifiers of known licence
sentences, and the sequence of identifiers is matched against ordered rules. It is one pass without a
shuffle, and a text without a legal keyword is never split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    PROPRIETARY,
    RULES,
    SENTENCES,
    Rule,
)

UNKNOWN = "unknown"

# Closing punctuation, unless it ends an abbreviation, or a line holding only comment marks. A single line
# break ends nothing, because licence texts are wrapped.
_SENTENCE_END = r"""[.!?](?<!\b(?:v|inc|ltd|co)\.)["')]*+\s|\n[ \t\r#*/;-]*+\n"""
# Rewrites that lead to the normal form, in order.
_NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    ("[^a-z0-9]+", " "),
)
_RULE_TYPE = "struct<strictness int, precedence int, license string, category string, sequence string>"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """One row per row of ``doc_id`` and ``text``, from the whole text.

    - ``sentence_ids``: the known sentences in text order; ``unknown`` for any other that speaks of a licence.
    - ``licenses``: every licence found, once each, in rule order.
    - ``license`` and ``category``: the most demanding of them, the earlier rule winning a tie.

    Open licences also say "all rights reserved", so a proprietary rule applies only if no earlier one did.
    A text without a licence, such as a null or empty one, has empty arrays and null for the other two.
    Repeated rows give repeated results, and an empty table an empty one.
    """
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    identified = lowered.select(
        "doc_id",
        _match_sentences(F.col("text"), sentences, keywords).alias("sentence_ids"),
    )
    matched = identified.withColumn("found", _apply_rules(F.col("sentence_ids"), rules))
    strictest = F.array_max("found")
    return matched.select(
        "doc_id",
        strictest["license"].alias("license"),
        strictest["category"].alias("category"),
        F.array_distinct(F.col("found")["license"]).alias("licenses"),
        "sentence_ids",
    )


def _match_sentences(
    text: Column, sentences: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    def is_legal(passage: Column) -> Column:
        return reduce(or_, (passage.contains(keyword) for keyword in keywords))

    def normalize(sentence: Column) -> Column:
        return reduce(
            lambda result, rewrite: F.regexp_replace(result, *rewrite),
            _NORMALIZATION_RULES,
            sentence,
        )

    def identify(sentence: Column) -> Column:
        # Lines without closing punctuation run together, so one sentence may hold several known ones.
        places = [
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in sentences.items()
        ]
        return F.sort_array(F.filter(F.array(*places), lambda place: place["at"] > 0))[
            "name"
        ]

    def or_unknown(sentence: Column) -> Column:
        unexplained = (F.size(sentence["known"]) == 0) & sentence["text"].contains(
            "licens"
        )
        return F.when(unexplained, F.array(F.lit(UNKNOWN))).otherwise(sentence["known"])

    normal = F.transform(F.filter(F.split(text, _SENTENCE_END), is_legal), normalize)
    examined = F.transform(
        normal,
        lambda sentence: F.struct(
            sentence.alias("text"), identify(sentence).alias("known")
        ),
    )
    return F.when(
        is_legal(text), F.flatten(F.transform(examined, or_unknown))
    ).otherwise(F.array())


def _apply_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """The matching rules, as structs that sort by strictness."""
    table = [
        F.struct(
            F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
            F.lit(-position).alias("precedence"),
            F.lit(rule.license).alias("license"),
            F.lit(rule.category).alias("category"),
            F.lit("".join(f"<{name}>" for name in rule.sentences.split())).alias(
                "sequence"
            ),
        )
        for position, rule in enumerate(rules)
    ]
    none = F.array().cast(f"array<{_RULE_TYPE}>")

    def state(unused: Column, found: Column) -> Column:
        return F.struct(unused.alias("unused"), found.alias("found"))

    def try_rule(so_far: Column, rule: Column) -> Column:
        unused, found = so_far["unused"], so_far["found"]
        applies = unused.contains(rule["sequence"]) & (
            (rule["category"] != PROPRIETARY) | (F.size(found) == 0)
        )
        used_up = F.replace(unused, rule["sequence"], F.lit("<>"))
        return F.when(applies, state(used_up, F.array_append(found, rule))).otherwise(
            so_far
        )

    start = state(
        F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")), none
    )
    return F.when(
        F.size(sentence_ids) > 0, F.aggregate(F.array(*table), start, try_rule)["found"]
    ).otherwise(none)
