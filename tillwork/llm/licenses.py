"""Sentence-level license detection.

Each text is split into sentences, which are normalised and mapped to the IDs of the license
sentence patterns they contain. Ordered rules then match the ID sequence, which distinguishes
licenses that differ by a single clause. Based on German, Manabe and Inoue, "A
sentence-matching method for automatic license identification of source code files" (2010).

Uses only row-level built-in functions, so it needs no shuffle and no Python UDFs.
"""

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    AMBIGUOUS_GRANT_PATTERN,
    PROSE,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_GRANT,
    UNKNOWN_GRANT_PATTERN,
    LicenseRule,
)

# Category assigned when no license is detected.
NO_LICENSE = "none"

# Split on terminal punctuation (except "v." for "version") or on a line without letters or digits.
# Other line breaks are ignored, since licenses are usually hard-wrapped inside comments.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[^\n\p{L}\p{N}]*+\n"


def extract_sentence_ids(text: Column) -> Column:
    """Return the text's sentence IDs, each followed by a space, collapsing consecutive prose IDs.

    `text` must be lowercase. Sentences without letters, such as list numbers, are skipped.
    """
    sentences = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}")
    )
    candidates = F.transform(
        sentences,
        lambda sentence: F.when(
            _has_license_keyword(sentence), _normalise_sentence(sentence)
        ),
    )
    cleaned = F.transform(candidates, _remove_false_grants)
    sentence_ids = F.transform(
        cleaned,
        lambda sentence: F.when(sentence.isNotNull(), _identify_sentence(sentence)),
    )
    joined = F.concat(F.array_join(sentence_ids, " ", PROSE), F.lit(" "))
    return F.when(
        _has_license_keyword(text),
        F.regexp_replace(joined, f"{PROSE} (?={PROSE} )", ""),
    ).otherwise("")


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect the licenses in each row and return doc_id, licenses, category and sentences.

    `licenses` lists the distinct matching rule names in order of appearance. `category` is their most
    restrictive category. `sentences` lists the IDs of the license sentences as evidence. Texts without
    license sentences, including null and empty ones, get empty lists and the category `none`. Merely
    mentioning or negating a license does not count as a match.
    """
    return _match_license_rules(docs, F.col("doc_id"), rules).withColumnRenamed(
        "row", "doc_id"
    )


def filter_by_license(
    docs: DataFrame,
    categories: Collection[str] = ("public_domain", "permissive"),
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return the rows of `docs` whose `scan_licenses` category is in `categories`, with all columns.

    Texts with no license, including null and empty ones, are kept only if `categories` includes `none`.
    """
    if unknown := set(categories) - {*CATEGORIES, NO_LICENSE}:
        raise ValueError(f"there is no licence category {', '.join(sorted(unknown))}")
    # Avoid a plain filter: predicate pushdown would re-evaluate the scan expressions at every reference.
    row_if_allowed = F.when(F.col("category").isin(*categories), F.array("row"))
    return _match_license_rules(docs, F.struct("*"), rules).select(
        F.inline(row_if_allowed)
    )


def _match_license_rules(
    docs: DataFrame, row: Column, rules: Sequence[LicenseRule]
) -> DataFrame:
    lowercased = docs.select(
        row.alias("row"),
        F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"),
    )
    with_ids = lowercased.select(
        "row", extract_sentence_ids(F.col("text")).alias("ids")
    )

    # Replace each match with its rule index in angle brackets.
    tagged_ids = F.col("ids")
    for rule_idx, rule in enumerate(rules):
        tagged_ids = F.regexp_replace(
            tagged_ids, f"(?<![^ ])(?:{rule.sequence})", f"<{rule_idx}> "
        )
    rule_indices = F.array_distinct(
        F.regexp_extract_all(tagged_ids, F.lit("<([0-9]+)>"), 1)
    ).cast("array<int>")
    matched = with_ids.withColumn(
        "numbers", F.when(F.col("ids") != "", rule_indices).otherwise(F.array())
    )

    rule_names = F.lit([rule.name for rule in rules]).cast("array<string>")
    category_ranks = F.lit([CATEGORIES.index(rule.category) for rule in rules]).cast(
        "array<int>"
    )
    strictest_rank = F.array_max(
        F.transform("numbers", lambda rule_idx: category_ranks[rule_idx])
    )
    return matched.select(
        "row",
        F.transform("numbers", lambda rule_idx: rule_names[rule_idx]).alias("licenses"),
        F.coalesce(
            F.get(F.lit(list(CATEGORIES)), strictest_rank), F.lit(NO_LICENSE)
        ).alias("category"),
        F.array_remove(F.regexp_extract_all("ids", F.lit("[^ ]+"), 0), PROSE).alias(
            "sentences"
        ),
    )


def _has_license_keyword(text: Column) -> Column:
    """Check whether a word starts with a license keyword. A substring check skips the regex for most text."""
    return reduce(
        operator.or_,
        (
            text.contains(keyword) & text.rlike(rf"{keyword}(?<!\p{{L}}{keyword})")
            for keyword in LICENSE_KEYWORDS
        ),
    )


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in (
        (r"(?<=[0-9])\+", " or later"),
        (r"(?:\bv(?:ersion)?|(?<=gpl)v)[\s.]*(?=[0-9])", " "),
        (r"[^\p{L}\p{N}]+|(?<=\p{L})(?=[0-9])", " "),
        (r"\bversion (?=[0-9])", ""),
        ("licenc", "licens"),
    ):
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _remove_false_grants(sentence: Column) -> Column:
    """Mask ambiguous grant phrases unless the sentence mentions a license. One check covers all phrases."""
    return F.when(sentence.contains("licen"), sentence).otherwise(
        F.regexp_replace(sentence, AMBIGUOUS_GRANT_PATTERN, "-")
    )


def _identify_sentence(sentence: Column) -> Column:
    """Return the space-separated IDs of the patterns that match a normalised sentence.

    Wherever a pattern starts, a marker is inserted that lists what each pattern matches there.
    Lookaheads consume no input, so matches may overlap and repeat.
    """
    patterns = [*SENTENCE_PATTERNS.values(), UNKNOWN_GRANT_PATTERN]
    lookahead = rf"\b(?=(?:{'|'.join(patterns)})\b)" + "".join(
        rf"(?=({pattern})\b|)" for pattern in SENTENCE_PATTERNS.values()
    )
    group_refs = "".join(f"${i + 1}," for i in range(len(SENTENCE_PATTERNS)))
    markers = F.regexp_extract_all(
        F.regexp_replace(sentence, lookahead, f"<{group_refs}>"), F.lit("<([^>]*)>"), 1
    )
    pattern_ids = F.lit(list(SENTENCE_PATTERNS))

    def parse_marker(marker: Column) -> Column:
        matches = F.regexp_extract_all(marker, F.lit("([^,]*),"), 1)
        return _concat_or_default(
            F.zip_with(
                matches,
                pattern_ids,
                lambda match, pattern_id: F.when(match != "", pattern_id),
            ),
            UNKNOWN_GRANT,
        )

    return _concat_or_default(F.transform(markers, parse_marker), PROSE)


def _concat_or_default(values: Column, default: str) -> Column:
    """Join the non-null values with spaces, or return `default` if there are none."""
    return F.regexp_replace(F.array_join(values, " "), "^$", default)
