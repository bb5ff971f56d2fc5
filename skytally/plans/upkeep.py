"""A single restartable job that runs all the steps needed to keep a store up to date."""

from pyspark.sql import DataFrame

from skytally.operators.responses import MAX_STATE_ENTRIES
from skytally.plans.analysis import update_store_analysis
from skytally.plans.collector import collect_responses
from skytally.plans.maintenance import apply_changes
from skytally.plans.retention import DETAIL_RETENTION_DAYS, roll_up_expired
from skytally.sources.store import Store


def maintain_store(
    store: Store,
    responses: DataFrame,
    changes: DataFrame,
    detail_days: int = DETAIL_RETENTION_DAYS,
    cap: int = MAX_STATE_ENTRIES,
) -> None:
    """Load responses, merge changes and roll up expired days.

    The summary and the trend are updated after both the load and the merge. The rollup runs last
    because rolled-up rows can no longer be corrected.
    """
    collect_responses(store, responses, cap=cap)
    update_store_analysis(store)
    apply_changes(store, changes)
    update_store_analysis(store)
    roll_up_expired(store, detail_days)
