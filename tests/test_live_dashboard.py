"""Reports kept current by the stream, against computing them anew after every batch."""

import os

from txnrisk.operators import reports
from txnrisk.sources.tables import read_table
from txnrisk.streaming import live_dashboard


def recomputed(scored):
    """The reports of all scored rows, in plain Python."""
    rows = sorted((r.asDict() for r in scored.collect()), key=lambda r: r["record_id"])
    rows = sorted(rows, key=lambda r: r["transaction_id"], reverse=True)[:5000]  # sorting keeps the order of equal IDs
    flagged = [r for r in rows if r["prediction"] == 1.0]
    numbered = lambda report, found: {(report, i, *x) for i, x in enumerate(found, 1)}
    count = lambda some: {t: sum(r["type"] == t for r in some) for t in {r["type"] for r in some} - {None}}
    alerts = sorted(flagged, key=lambda r: r["fraud_probability"], reverse=True)[:20]
    pairs = lambda some: [(r["transaction_id"], r["fraud_probability"]) for r in some]
    out = numbered("type_distribution", sorted(count(rows).items(), key=lambda x: (-x[1], x[0])))
    out |= numbered("fraud_by_type", sorted(count(flagged).items()))
    out |= numbered("probability_series", pairs(rows[:500])) | numbered("top_fraud_alerts", pairs(alerts)) | numbered("raw_preview", pairs(rows[:100]))
    return out, {"total_transactions": len(rows), "fraud_detected": len(flagged)}


def test_no_valid_record_leaves_zero_headlines(spark, sf001, scratch):
    os.makedirs(f"{scratch}/data")
    os.symlink(f"{sf001}/risk_models.parquet", f"{scratch}/data/risk_models.parquet")
    read_table(spark, sf001, "txn_messages").limit(5).selectExpr("record_id", "cast('{' as binary) as value").coalesce(1) \
        .write.parquet(f"{scratch}/data/txn_messages.parquet")
    found = live_dashboard.live_dashboard(spark, f"{scratch}/data").collect()
    assert sorted((r["position"], r["item"], r["value"]) for r in found) == [(i, k, 0.0) for i, k in enumerate(reports.KPIS, 1)]
