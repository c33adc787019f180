"""Joins against the cohort and the vocabulary.

No join here forces a broadcast. The vocabulary can hold millions of concepts, so Spark chooses
the strategy from sizes: statically from file statistics and again at run time under adaptive
execution, broadcasting a side only when it is measured below the broadcast threshold and falling
back to a shuffle join otherwise. Skewed keys (one concept can carry a tenth of all conditions) are
split by adaptive skew-join handling when the join shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAPPED_FROM = "Mapped from"


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, key: str = "person_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is a cohort person id (a left semi-join; adds no rows)."""
    ids = cohort.select(F.col("person_id").alias(key))
    return df.join(ids, key, "left_semi")


def concept_subset(concept: DataFrame, vocabulary: str | Sequence[str] | None = None,
                   domain: str | Sequence[str] | None = None,
                   require_code: bool = False) -> DataFrame:
    """Concepts of the given vocabularies and domains, for use as a join side."""
    cond = F.lit(True)
    if vocabulary is not None:
        vocab = [vocabulary] if isinstance(vocabulary, str) else list(vocabulary)
        cond = cond & F.col("vocabulary_id").isin(vocab)
    if domain is not None:
        dom = [domain] if isinstance(domain, str) else list(domain)
        cond = cond & F.col("domain_id").isin(dom)
    if require_code:
        cond = cond & F.col("concept_code").isNotNull()
    return concept.filter(cond)


def lookup_concept(df: DataFrame, concept: DataFrame, key: str, outputs: dict[str, str],
                   vocabulary: str | None = None, domain: str | None = None) -> DataFrame:
    """Left lookup of concept attributes by id: ``outputs`` maps new column -> concept column.

    Restrictions apply to the concept side only, so a miss keeps its row with NULLs.
    """
    side = concept_subset(concept, vocabulary, domain).select(
        F.col("concept_id").alias("_lookup_id"),
        *[F.col(src).alias(dst) for dst, src in outputs.items()])
    return df.join(side, F.col(key) == F.col("_lookup_id"), "left").drop("_lookup_id")


def vocabulary_map(concept_relationship: DataFrame, concept: DataFrame,
                   vocabulary: str | Sequence[str] | None = None,
                   domain: str | Sequence[str] | None = None,
                   relationship: str = MAPPED_FROM, require_code: bool = True,
                   keep_unknown: bool = False) -> DataFrame:
    """Edges ``concept_id_1 -> concept_id_2`` of one relationship with the target's name and code.

    Returns (concept_id_1, concept_id_2, concept_name, concept_code). With ``keep_unknown`` an edge
    whose target is missing from ``concept`` is kept with NULL name and code; otherwise the target
    must be a concept of the requested vocabulary and domain (with a code if ``require_code``).
    """
    edges = concept_relationship.filter(F.col("relationship_id") == relationship).select(
        "concept_id_1", "concept_id_2")
    targets = concept_subset(concept, vocabulary, domain, require_code).select(
        F.col("concept_id").alias("concept_id_2"), "concept_name", "concept_code")
    return edges.join(targets, "concept_id_2", "left" if keep_unknown else "inner").select(
        "concept_id_1", "concept_id_2", "concept_name", "concept_code")


def map_vocabulary(df: DataFrame, mapping: DataFrame, key: str, how: str = "inner",
                   code: str = "code", name: str | None = None) -> DataFrame:
    """Expand each row to every mapped code of its concept ``key`` (one-to-many).

    ``how="left"`` keeps rows whose concept has no edge, with NULL code.
    """
    cols = [F.col("concept_id_1").alias("_map_id"), F.col("concept_code").alias(code)]
    if name:
        cols.append(F.col("concept_name").alias(name))
    side = mapping.select(cols)
    return df.join(side, F.col(key) == F.col("_map_id"), how).drop("_map_id")


def link_visits(events: DataFrame, visits: DataFrame,
                within: Column | None = None) -> DataFrame:
    """Join events to their own visit: same person and visit id, optionally a date condition.

    An event with no visit id, a visit of another person or an unknown visit gives no row.
    """
    v = visits.select(
        F.col("person_id").alias("_v_person"), F.col("visit_occurrence_id").alias("_v_id"),
        "visit_start_date", "visit_end_date")
    cond = ((F.col("person_id") == F.col("_v_person"))
            & (F.col("visit_occurrence_id") == F.col("_v_id")))
    if within is not None:
        cond = cond & within
    return events.join(v, cond, "inner").drop("_v_person", "_v_id")
