"""Physical plans: filters and columns reach the scan, one body exchange, no Python evaluation."""

from ranklake.plans import feeds


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan, table):
    return [ln for ln in plan.splitlines() if "FileScan" in ln and f"{table}.parquet" in ln]


def test_feed_scan_pushes_source_filter_and_prunes_columns(spark, sf001):
    plan = _plan(feeds.ingest_rest_feed(spark, sf001))
    scans = _scans(plan, "feed_pages")
    assert scans and all("EqualTo(source,MAL)" in s for s in scans)
    for s in scans:
        schema = s[s.index("ReadSchema"):]
        assert "fetched_at" not in schema and "error" not in schema
    # The counted-run scan reads only the small run columns.
    assert any("body" not in s[s.index("ReadSchema"):] for s in scans)


def test_counted_pages_are_shuffled_once(spark, sf001):
    plan = _plan(feeds.feeds(spark, sf001).rows(eligible_only=True))
    assert plan.count("REPARTITION_BY_NUM") == 1
