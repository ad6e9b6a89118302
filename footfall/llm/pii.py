"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016), in Spark SQL.

The protected entities are the identifiers detected by :mod:`identifiers`. Masking one is not enough
if a co-occurring term, such as a rare surname, can re-identify it. A term's *disclosure* of an
entity is the fraction of the entity's information content that the term reveals::

    PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log(p(entity))

The probabilities are relative document frequencies. Disclosure is 0 for an unrelated term, and 1
for a term that never occurs without the entity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import (
    sorted_array_contains,
    evaluate_once,
    pack_columns,
    text_key,
    unpack_columns,
)
from footfall.llm.identifiers import (
    drop_overlapping_spans,
    apply_masks,
    find_spans,
    find_identifier_spans,
    identity,
    empty_spans,
)
from footfall.operators.joins import join_lookup
from footfall.sources.scratch import stage

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class DisclosureThresholds:
    """Minimum disclosure to replace a term by its class (``generalise``) or redact it (``remove``).

    A term and an entity must co-occur in at least ``min_texts`` distinct texts. Otherwise every
    word that occurs only once would appear to disclose the entities in its text.
    """

    generalise: float = 0.9
    remove: float = 0.99
    min_texts: int = 3


def sanitise(
    docs: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Return every row with its PII ``spans`` and its ``sanitised`` text.

    The identifier spans come first, followed by spans of kind ``term``: words outside the
    identifiers that disclose an identifier in the same text. A text without identifiers is
    therefore never changed. Identifiers become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``,
    generalised terms ``[NAME]``, ``[NUMBER]`` or ``[WORD]``, and removed terms ``[REMOVED]``.

    A null text has no spans and stays null. Duplicate rows count as separate documents but as one
    distinct text. An entity that occurs in every document has no information content, so no term
    discloses it.
    """
    spans_df = _add_pii_spans(docs, thresholds)
    return unpack_columns(
        spans_df,
        spans=F.col("spans"),
        sanitised=apply_masks(spans_df["text"], spans_df["spans"]),
    )


def mask_personal_data(
    docs: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Replace ``text`` with its sanitised form (see :func:`sanitise`), keeping all rows and columns."""
    spans_df = _add_pii_spans(docs, thresholds)
    return unpack_columns(
        spans_df, text=apply_masks(spans_df["text"], spans_df["spans"])
    )


def _add_pii_spans(docs: DataFrame, thresholds: DisclosureThresholds) -> DataFrame:
    def mask_word(word: Column) -> Column:
        class_mask = (
            F.when(word.rlike(r"\p{N}"), "[NUMBER]")
            .when(word.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )

        def choose_mask(term: Column) -> Column:
            removal_mask = F.when(
                sorted_array_contains(F.col("to_remove"), term), "[REMOVED]"
            )
            return removal_mask.when(
                sorted_array_contains(F.col("to_generalise"), term), class_mask
            )

        return evaluate_once(F.lower(word), choose_mask)

    term_spans = drop_overlapping_spans(
        find_spans(F.col("text"), "term", _TERM_PATTERN, mask_word), F.col("found")
    )
    term_spans = F.when(F.col("to_remove").isNotNull(), term_spans).otherwise(
        empty_spans()
    )
    packed_df = pack_columns(docs, text=F.col("text"), text_key=text_key())
    return (
        join_lookup(
            packed_df,
            _find_risky_terms(docs.select("text"), thresholds),
            ["text_key"],
            "left",
        )
        .withColumn("found", find_identifier_spans(F.col("text")))
        .withColumn("spans", F.concat("found", term_spans))
    )


def _find_risky_terms(texts: DataFrame, thresholds: DisclosureThresholds) -> DataFrame:
    """Return sorted ``to_remove`` and ``to_generalise`` arrays per distinct text with risky terms."""
    pii_texts = _find_texts_with_identifiers(texts)
    mentions = stage(
        _build_entity_cohorts(pii_texts, thresholds.min_texts).join(
            pii_texts, "text_key"
        )
    )
    cooccurrences = mentions.withColumn("term", F.explode("terms"))
    cooccurrence_counts = stage(
        cooccurrences.groupBy("cohort", "n_entity", "term")
        .agg(F.sum("n_copies").alias("n_both"), F.count("*").alias("n_texts"))
        .filter(F.col("n_texts") >= thresholds.min_texts)
    )
    # A common word co-occurs with every cohort, so it is a hot key that skews the join below.
    doc_frequencies = stage(
        texts.select(F.explode(_distinct_terms()).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
        .join(
            cooccurrence_counts.groupBy("term").agg(F.count("*").alias("n_cohorts")),
            "term",
        )
    )
    information_content = F.log(texts.count() / F.col("n_entity"))
    disclosure = 1 - F.try_divide(
        F.log(F.col("n_term") / F.col("n_both")), information_content
    )
    risky_terms = stage(
        join_lookup(cooccurrence_counts, doc_frequencies, ["term"], weight="n_cohorts")
        .select("cohort", "term", disclosure.alias("share"))
        .filter(F.col("share") >= min(thresholds.generalise, thresholds.remove))
    )
    should_remove = F.col("share") >= thresholds.remove
    return stage(
        join_lookup(
            cooccurrences.select("text_key", "cohort", "term"),
            risky_terms,
            ["cohort", "term"],
        )
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_set(F.when(should_remove, F.col("term")))).alias(
                "to_remove"
            ),
            F.sort_array(F.collect_set(F.when(~should_remove, F.col("term")))).alias(
                "to_generalise"
            ),
        )
    )


def _distinct_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )


def _find_texts_with_identifiers(texts: DataFrame) -> DataFrame:
    """Return the entities, terms and row count of each distinct text that contains identifiers."""
    entities = F.array_distinct(
        F.transform(find_identifier_spans(F.col("text")), identity)
    )
    return stage(
        texts.withColumn("entities", entities)
        .filter(F.size("entities") > 0)
        .select(
            text_key().alias("text_key"), "entities", _distinct_terms().alias("terms")
        )
        .groupBy("text_key")
        .agg(
            F.first("entities").alias("entities"),
            F.first("terms").alias("terms"),
            F.count("*").alias("n_copies"),
        )
    )


def _build_entity_cohorts(pii_texts: DataFrame, min_texts: int) -> DataFrame:
    """Return ``text_key, cohort, n_entity`` for entities in at least ``min_texts`` distinct texts.

    Entities that occur in exactly the same texts have the same statistics and form one cohort, so
    an address list costs no more than a single address. ``n_entity`` is their document frequency.
    """
    mentions = pii_texts.select(
        "text_key", "n_copies", F.explode("entities").alias("entity")
    )
    entity_stats = stage(
        mentions.groupBy("entity")
        .agg(
            F.bit_xor("text_key").alias("cohort"),
            F.sum("n_copies").alias("n_entity"),
            F.count("*").alias("n_texts"),
        )
        .filter(F.col("n_texts") >= min_texts)
    )
    cohort_mentions = join_lookup(mentions, entity_stats, ["entity"], weight="n_texts")
    return cohort_mentions.select("text_key", "cohort", "n_entity").distinct()
