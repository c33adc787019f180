"""Reusable table operators."""

from ehr_harmonize.operators.joins import (
    concept_subset, link_visits, lookup_concept, map_vocabulary, restrict_to_cohort,
    vocabulary_map,
)
from ehr_harmonize.operators.lookups import first_by_position
from ehr_harmonize.operators.ordinals import assign_batches, global_ordinal
from ehr_harmonize.operators.ranking import rank_within

__all__ = [
    "assign_batches", "concept_subset", "first_by_position",
    "global_ordinal", "link_visits", "lookup_concept", "map_vocabulary",
    "rank_within", "restrict_to_cohort", "vocabulary_map",
]
