"""Reconcile the raw zone with the ledger."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from newsdesk import schema
from newsdesk.jobs.ingest import land_latest_valid
from newsdesk.operators.manifests import ledger_state
from newsdesk.operators.payloads import successful_deliveries, with_doc_count
from newsdesk.scratch import materialize
from newsdesk.sources.ledger import read_ledger, upsert_ledger
from newsdesk.sources.raw_zone import read_raw

log = logging.getLogger(__name__)


def repair_raw_zone(deliveries: DataFrame, raw_dir: str, ledger_dir: str) -> DataFrame:
    """Ensure every month marked successful has a valid payload, and return each month's `action`.

    A month with a valid payload is `kept`, or `adopted` if the ledger had not recorded it. A
    missing or corrupt payload is `restored` from the latest valid delivery; if there is none, the
    month is `requeued` for the next ingest. Rerunning the repair changes no payloads or statuses.
    """
    spark = deliveries.sparkSession
    stored = with_doc_count(read_raw(spark, raw_dir)).drop("body", "landing")
    state = ledger_state(read_ledger(spark, ledger_dir))
    recorded = state.selectExpr(*schema.FEED_PERIOD_KEY, "status AS recorded")
    is_success = col("recorded") == schema.SUCCESS
    months = stored.join(recorded, schema.FEED_PERIOD_KEY, "full")
    months = materialize(months.filter(isnotnull("doc_count") | is_success))

    valid = months.filter("doc_count > 0").withColumns(
        {
            "status": lit(schema.SUCCESS),
            "action": when(is_success, "kept").otherwise("adopted"),
        }
    )
    invalid = months.filter("coalesce(doc_count, 0) = 0").select(
        *schema.FEED_PERIOD_KEY, "recorded"
    )
    candidates = invalid.drop("recorded").join(
        successful_deliveries(deliveries), schema.FEED_PERIOD_KEY, "left"
    )
    landed = land_latest_valid(deliveries, candidates, raw_dir)
    restore_failed = col("status") == schema.FAILED
    repairs = landed.rows.join(invalid, schema.FEED_PERIOD_KEY).withColumns(
        {
            "action": when(restore_failed, "requeued").otherwise("restored"),
            "reason": when(restore_failed, schema.PAYLOAD_LOST),
        }
    )

    outcomes = valid.unionByName(repairs, allowMissingColumns=True)
    upsert_ledger(
        outcomes.filter("action = 'restored' OR NOT status <=> recorded"), ledger_dir
    )
    log.info(
        "Restored %d months; %d must be fetched again", landed.succeeded, landed.failed
    )
    return outcomes.select(*schema.FEED_PERIOD_KEY, "action")
