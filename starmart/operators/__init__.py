"""Generic DataFrame operators: projection, dedup, joins, aggregates, checks,
sketches and versioning.  None of them knows about sales."""

from starmart.operators.aggregates import (
    dense_revenue_rank,
    grand_total,
    ratio,
    share_of_total,
    share_within,
    top_k,
    top_k_per_group,
)
from starmart.operators.dedup import (
    dropped_rows,
    first_of_group,
    keep_first,
    keep_lowest_id,
    members_of_key_sets,
    one_per_key,
    split_key_sets,
)
from starmart.operators.joins import (
    attach_composite_key,
    attach_key,
    attach_nullable_key,
    broadcast_if_small,
    fits_in,
    reduce_lookup,
    resolve_lookup,
    with_ids,
    without_ids,
)
from starmart.operators.profile import profile_columns
from starmart.operators.project import (
    drop_columns,
    filter_prefix,
    rename_columns,
)
from starmart.operators.quality import (
    Check,
    check_freshness,
    check_relationship,
    check_unique,
    failed_checks,
    run_checks,
)
from starmart.operators.versions import attach_valid_version, latest_version, version_history

__all__ = [
    "Check",
    "attach_composite_key",
    "attach_key",
    "attach_nullable_key",
    "attach_valid_version",
    "broadcast_if_small",
    "check_freshness",
    "check_relationship",
    "check_unique",
    "dense_revenue_rank",
    "drop_columns",
    "dropped_rows",
    "failed_checks",
    "filter_prefix",
    "first_of_group",
    "fits_in",
    "grand_total",
    "keep_first",
    "keep_lowest_id",
    "latest_version",
    "members_of_key_sets",
    "one_per_key",
    "profile_columns",
    "ratio",
    "reduce_lookup",
    "rename_columns",
    "resolve_lookup",
    "run_checks",
    "share_of_total",
    "share_within",
    "split_key_sets",
    "top_k",
    "top_k_per_group",
    "version_history",
    "with_ids",
    "without_ids",
]
