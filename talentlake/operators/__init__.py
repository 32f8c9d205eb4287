"""Table operators: survivor dedup, ordered upsert replay, constraint checks, numbering."""

from talentlake.operators.constraints import constraint_violations
from talentlake.operators.dedup import dedup_by_key
from talentlake.operators.ordering import ordinal
from talentlake.operators.upsert import merged_states, replay_upserts, upsert, upsert_into_state, upsert_state

__all__ = ["constraint_violations", "dedup_by_key", "merged_states", "ordinal", "replay_upserts", "upsert", "upsert_into_state", "upsert_state"]
