"""Registry of live tables that need only one log and one root directory, keyed by CLI name.

Each entry takes `(log, root)` and returns a function of `(checkpoint, every)` that starts the streaming query.
"""

from functools import partial

from weirlake.plans.live.sales import (
    MATCH_FIELDS,
    sales_state_table,
    start_deduplication,
    start_quick_cancellations,
    start_state_upserts,
)
from weirlake.plans.live.totals import (
    ClosingHours,
    start_hourly_totals,
    start_reject_rates,
)
from weirlake.plans.sales.events import TRUSTED_FIELDS
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import Zone

LIVE_TABLES = {
    "distinct-sales": lambda log, root: partial(
        start_deduplication, log, Zone(log.spark, root, TRUSTED_FIELDS)
    ),
    "current-sales": lambda log, root: partial(
        start_state_upserts, log, sales_state_table(log.spark, root)
    ),
    "quick-cancellations": lambda log, root: partial(
        start_quick_cancellations,
        log,
        Zone(log.spark, f"{root}/seen", TRUSTED_FIELDS),
        Zone(log.spark, f"{root}/matches", MATCH_FIELDS),
    ),
    "hourly-totals": lambda log, root: partial(
        start_hourly_totals, log, Snapshot(log.spark, root)
    ),
    "closed-hours": lambda log, root: partial(
        ClosingHours.at(log.spark, root).start, log
    ),
    "reject-rates": lambda log, root: partial(
        start_reject_rates, log, Snapshot(log.spark, root)
    ),
}
