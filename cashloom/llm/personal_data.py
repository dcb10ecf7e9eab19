"""Redaction of personal data (PII) and of terms that could re-identify it.

Regular expressions detect the protected *entities*: each distinct e-mail address, IP address, card
number and phone number. Masking them is not enough if the surrounding words co-occur only with
that entity. The disclosure risk of a term t for an entity c is measured over the whole corpus as

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

which is 1 if the term never occurs without the entity. A term that reaches the threshold is
replaced by its first generalisation below the threshold, or removed. This follows Sanchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).

Every entity is scored, even if it occurs in a single text. Every rare word in that text would
score 1 by chance alone, so a term that co-occurs with an entity in only one text must be within
the context window of a mention. If they co-occur in multiple texts, the term may appear anywhere.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    flatten,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cashloom.llm.corpus import materialize_for_join, select_texts
from cashloom.llm.spans import bind, blank_spans, find_spans, sort_spans, replace_spans
from cashloom.operators.joins import skew_aware_join, salted_join
from cashloom.session import as_scratch_table

_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that control what is redacted and how strictly.

    ``max_disclosure``: the disclosure risk at or above which a term is masked.
    ``near_words``: the context window, in words on each side of a mention (about a sentence).
    ``protected``: additional words or phrases to treat as entities, such as names or diagnoses.
    ``broader``: generalisations of lowercase terms, most specific first. Numbers need no entry, as
    their trailing digits are masked: 1987, 198x, 19xx.
    ``everywhere``: also mask a disclosing term in documents that don't contain its entity.
    """

    max_disclosure: float = 0.9
    near_words: int = 20
    protected: Sequence[str] = ()
    broader: Mapping[str, Sequence[str]] = field(default_factory=dict)
    everywhere: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        values = transform(split(reverse(digits), ""), luhn_value)
        checksum = aggregate(values, lit(0), lambda total, value: total + value)
        return when(length(digits).between(14, 19), checksum % 10 == 0)

    return bind(_extract_digits(value), is_valid)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# For each kind: its regex, a match validator, a literal present in every match, and a normaliser
# that maps equivalent matches to one entity. The lookbehinds and possessive quantifiers don't
# change what matches. They keep matching linear and avoid stack overflows on very long runs.
_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        "@",
        lower,
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        ".",
        lower,
    ),
    "card": (r"[0-9](?:[ -]?[0-9]){13,}+", _is_card, "", _extract_digits),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, "+", _extract_digits),
}
BASE_KINDS = tuple(_PATTERNS)
_KINDS = (*BASE_KINDS, "protected", "term")


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return (doc_id, spans, text) for every row, with personal data masked in ``text``.

    ``spans`` are (kind, start, end, replacement) in the original text, sorted by start and kind.
    The kinds are `BASE_KINDS`, ``protected`` for the policy's phrases and ``term`` for terms that
    disclose an entity. Documents without findings are unchanged, and null text becomes an empty
    string. The result depends only on the texts, so ids may be null or duplicated. Duplicate texts
    count towards the probabilities, but not as co-occurrence in multiple texts.
    """
    texts = select_texts(docs).withColumn("content", unhex(sha2("text", 256)))
    annotated = texts.select(
        "content", "text", _find_entities(col("text"), policy).alias("entities")
    )
    # A filter on ``entities`` would be pushed below the projection and scan each text twice.
    non_empty = F.filter(array("entities"), lambda entities: size(entities) > 0)
    entity_texts = as_scratch_table(
        _deduplicate_texts(annotated.withColumn("entities", explode(non_empty)))
    )

    mentions = as_scratch_table(_build_entity_mentions(entity_texts))
    cooccurrences = _meetings(entity_texts.join(mentions, "content"), policy)
    disclosing_pairs = as_scratch_table(
        _find_disclosing_pairs(cooccurrences, texts, policy)
    )
    if policy.everywhere:
        unsafe_forms = skew_aware_join(
            _explode_term_forms(texts, policy),
            disclosing_pairs.select("form").distinct(),
            "form",
            "semi",
        )
        texts_to_redact = _deduplicate_texts(annotated)
    else:
        unsafe_forms = _find_unsafe_forms(
            entity_texts, mentions, disclosing_pairs, policy
        )
        texts_to_redact = entity_texts
    unsafe_by_text = unsafe_forms.groupBy("content").agg(
        collect_set("form").alias("unsafe")
    )

    entity_spans = transform(
        "entities", lambda span: span.dropFields("entity", "value")
    )
    spans = sort_spans(concat(entity_spans, _find_unsafe_term_spans(policy)), _KINDS)
    redactions = texts_to_redact.join(unsafe_by_text, "content", "left").select(
        "content", spans.alias("spans")
    )
    texts_with_spans = skew_aware_join(
        texts, materialize_for_join(redactions, 1 + size("spans")), "content"
    )
    return texts_with_spans.select(
        "doc_id",
        coalesce("spans", array()).alias("spans"),
        replace_spans(col("text"), col("spans"), lambda s: s["replacement"]).alias(
            "text"
        ),
    )


def _deduplicate_texts(annotated: DataFrame) -> DataFrame:
    return annotated.groupBy("content").agg(
        count("*").alias("copies"),
        first("text").alias("text"),
        first("entities").alias("entities"),
    )


def _make_span(kind: str, match: Column, replacement: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def _find_entities(text: Column, policy: RedactionPolicy) -> Column:
    """Return the spans of all protected values, with the raw ``value`` and normalised ``entity``."""
    patterns = dict(_PATTERNS)
    if phrases := sorted(filter(None, policy.protected), key=len, reverse=True):
        alternation = "|".join(map(re.escape, phrases))
        pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
        patterns["protected"] = (pattern, None, "", lower)

    def find_spans_of_kind(kind: str) -> Column:
        pattern, validator, required_literal, normalise = patterns[kind]
        return transform(
            find_spans(text, pattern, validator, required_literal),
            lambda match: (
                _make_span(kind, match, lit(f"[{kind.upper()}]"))
                .withField("entity", concat(lit(f"{kind}:"), normalise(match["value"])))
                .withField("value", match["value"])
            ),
        )

    return concat(*map(find_spans_of_kind, patterns))


def _build_entity_mentions(entity_texts: DataFrame) -> DataFrame:
    """Return (content, entity, entity_docs) for every entity in every text.

    Entities that occur in exactly the same texts have identical statistics, so they are merged.
    A long address list is therefore paired with its terms once rather than once per address.
    """
    entity_names = entity_texts.select(
        "content", "copies", explode(array_distinct("entities.entity")).alias("name")
    )
    entities = entity_names.groupBy("name").agg(
        bit_xor(xxhash64("content")).alias("entity"),
        F.sum("copies").alias("entity_docs"),
    )
    mentions = skew_aware_join(entity_names, entities, "name", "inner")
    return mentions.select("content", "entity", "entity_docs").distinct()


def _generalisations(term: Column, policy: RedactionPolicy) -> Column:
    """Return a lowercase term's generalisations, most specific first, or null if it has none."""
    masked_numbers = [
        concat(left(term, length(term) - n), lit("x" * n)) for n in (1, 2)
    ]
    numeric_forms = when(
        (term < ":") & term.rlike("^[0-9]{3,}$"), array(*masked_numbers)
    )
    if not policy.broader:
        return numeric_forms
    hierarchies = array(
        *(lit(list(hierarchy)) for hierarchy in policy.broader.values())
    )
    return coalesce(
        map_from_arrays(lit(list(policy.broader)), hierarchies)[term], numeric_forms
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _expand_term_forms(terms: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct terms and their generalisations."""

    def add_generalisations(terms: Column) -> Column:
        generalisations = array_compact(
            transform(terms, lambda term: _generalisations(term, policy))
        )
        return array_union(terms, flatten(generalisations))

    return bind(terms, add_generalisations)


def _explode_term_forms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per distinct ``form`` in each text."""
    return texts.withColumn(
        "form", explode(_expand_term_forms(_extract_terms(col("text")), policy))
    ).drop("text")


def _extract_context_terms(policy: RedactionPolicy) -> Column:
    """Return the terms in a text's ``entities`` and in the context window of each mention."""

    def extract_windows(segments: Column) -> Column:
        def slice_segment(terms: Column, index: Column) -> Column:
            n_after = when(index > 0, policy.near_words).otherwise(0)
            n_before = when(index < size(segments) - 1, policy.near_words).otherwise(0)
            return concat(
                F.slice(terms, 1, n_after), F.slice(reverse(terms), 1, n_before)
            )

        return transform(segments, slice_segment)

    # Replace existing newlines so that a newline can act as the delimiter for each mention.
    single_line = replace(col("text"), lit("\n"), lit(" "))
    delimited = replace_spans(
        single_line, sort_spans(col("entities"), _KINDS), lambda _: lit("\n")
    )
    windows = bind(transform(split(delimited, "\n"), _extract_terms), extract_windows)
    return flatten(concat(windows, transform("entities.value", _extract_terms)))


def _meetings(mentioning: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per (entity, form) co-occurrence in each text.

    ``is_near`` is true if the form is within the context window of any mention.
    """

    def flag_forms(forms: Column, is_near: bool) -> Column:
        flag = lit(is_near).alias("is_near")
        return transform(forms, lambda form: struct(form.alias("form"), flag))

    def flag_by_proximity(forms: Column, near_forms: Column) -> Column:
        far_forms = array_except(forms, near_forms)
        return concat(
            flag_forms(array_intersect(forms, near_forms), True),
            flag_forms(far_forms, False),
        )

    form_sets = array(
        _expand_term_forms(_extract_terms(col("text")), policy),
        _expand_term_forms(_extract_context_terms(policy), policy),
    )
    forms = inline(bind(form_sets, lambda pair: flag_by_proximity(pair[0], pair[1])))
    return mentioning.select("content", "copies", "entity", "entity_docs", forms)


def _find_disclosing_pairs(
    cooccurrences: DataFrame, texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the (entity, form) pairs whose disclosure risk reaches the policy's threshold.

    ``in_every_text`` is true if every text containing the entity also contains the form.
    """
    pair_counts = (
        cooccurrences.groupBy("entity", "entity_docs", "form")
        .agg(
            F.sum("copies").alias("shared_docs"),
            (bool_or("is_near") | (count("*") > 1)).alias("are_related"),
        )
        .filter("are_related")
    )
    doc_frequencies = (
        _explode_term_forms(texts, policy)
        .groupBy("form")
        .agg(count("*").alias("form_docs"))
    )
    information_content = log(lit(texts.count()) / col("entity_docs"))
    pmi = information_content + log(col("shared_docs") / col("form_docs"))
    return (
        skew_aware_join(pair_counts, doc_frequencies, "form", "inner")
        .filter((pmi > 0) & (pmi >= policy.max_disclosure * information_content))
        .selectExpr("entity", "form", "shared_docs = entity_docs AS in_every_text")
    )


def _find_unsafe_forms(
    entity_texts: DataFrame,
    mentions: DataFrame,
    disclosing_pairs: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return (content, form) for each form that discloses an entity in the same text.

    If a form occurs in every text containing its entity, ``mentions`` already identifies those
    texts. An entity's texts are tokenised again only for the remaining pairs.
    """
    direct_matches = salted_join(
        disclosing_pairs.filter("in_every_text"), mentions, "entity"
    )
    remaining_pairs = disclosing_pairs.filter("NOT in_every_text")
    candidates = skew_aware_join(
        mentions, remaining_pairs.select("entity").distinct(), "entity", "semi"
    )
    cooccurrences = _meetings(
        entity_texts.join(as_scratch_table(candidates), "content"), policy
    )
    verified_matches = skew_aware_join(
        cooccurrences, remaining_pairs, ["entity", "form"], "semi"
    )
    return direct_matches.select("content", "form").union(
        verified_matches.select("content", "form")
    )


def _find_unsafe_term_spans(policy: RedactionPolicy) -> Column:
    """Return the spans of a text's ``unsafe`` terms, excluding those inside entity spans."""

    def is_unsafe(form: Column) -> Column:
        return array_contains("unsafe", form)

    def make_term_span(match: Column) -> Column:
        generalisations = _generalisations(lower(match["value"]), policy)
        safe_forms = F.filter(generalisations, lambda form: ~is_unsafe(form))
        return _make_span(
            "term", match, coalesce(get(safe_forms, 0), lit(_REDACTION_PLACEHOLDER))
        )

    matches = bind(
        blank_spans(col("text"), sort_spans(col("entities"), _KINDS)),
        lambda context: find_spans(
            context, _TERM_PATTERN, lambda term: is_unsafe(lower(term))
        ),
    )
    return when(
        col("unsafe").isNotNull(), transform(matches, make_term_span)
    ).otherwise(array())
