"""Reusable DataFrame operators."""

from .asof import point_in_time_join, validity
from .components import connected_components, star_edges
from .constraints import having_parent, missing_parent, missing_required, shared_values
from .dedupe import first_occurrence, insert_if_absent, not_stored, repeats_of_first
from .scd2 import apply_changes, build_history, open_versions, versions_as_of
from .sequence import prior_max, with_neighbours

__all__ = ["apply_changes", "build_history", "connected_components", "first_occurrence",
           "having_parent", "insert_if_absent", "missing_parent", "missing_required", "not_stored", "open_versions",
           "point_in_time_join", "prior_max", "repeats_of_first", "shared_values", "star_edges", "validity",
           "versions_as_of", "with_neighbours"]
