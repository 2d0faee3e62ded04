"""The full profile agrees with the operators that it combines and with pandas."""

import pandas as pd

from custodia.plans import profiling


def test_every_part_is_filled(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in profiling.profile_tables(spark, sf001).collect()}
    frame = pd.read_parquet(f"{sf001}/admissions.parquet")
    cost, day = rows["admissions", "total_cost"], rows["admissions", "admission_date"]
    assert sum(b["count"] for b in cost.histogram) == frame.total_cost.notna().sum() == cost.row_count - cost.null_count
    assert cost.top_values[0]["count"] == frame.total_cost.value_counts().max()
    expected = frame.total_cost.corr(frame.room_id)
    assert abs({c.other: c.pearson for c in cost.correlations}["room_id"] - expected) < 1e-9
    assert day.kind == "datetime" and day.distinct_days == frame.admission_date.str[:10].nunique()
    assert sum(p.row_count for p in day.missing_patterns) == len(frame)
    assert day.extra_copies == frame.duplicated().sum()
    # Both kinds of alerts share their limits; the full profile judges correlation by another coefficient.
    single = lambda pairs: {p for p in pairs if p[2] not in ("empty", "high_correlation")}
    alerts = profiling.profile_alerts(spark, sf001).collect()
    assert single({(*k, a) for k, r in rows.items() for a in r.alerts}) == single({(r.table_name, r.column_name, r.alert) for r in alerts})
    assert "empty" in rows["departments", "head_doctor_id"].alerts and "unique" in rows["admissions", "admission_id"].alerts
