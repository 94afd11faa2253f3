"""Only rows that share their key with others are compared."""

from tests.fixtures import interview, models
from vaultline.plans import analytics, checks


def _log(spark):
    rows = [interview(i, f"i{i}", "DRAFT", "2024-01-01 09:00:00") for i in range(300)]
    log = models(spark, interviews=rows + [interview(7, "i7", "CANCELLED", "2024-01-02 09:00:00"), rows[9]])
    return log.with_raw({t: log.raw("candidates").limit(0) for t in ("job_functions", "skills")})


def test_deduplication_keeps_single_rows_and_the_newest_of_others(spark):
    got = {r["_offset"]: r["status"] for r in analytics.dedup_by_offset(_log(spark)).collect()}
    assert len(got) == 300 and got["7"] == "CANCELLED" and got["9"] == "DRAFT"


def test_duplicate_offsets_tell_copies_from_conflicts(spark):
    rows = checks.check_duplicate_offsets(_log(spark)).where("table_name = 'interviews'").collect()
    assert sorted((r["offset"], r["record_count"], r["variants"]) for r in rows) == [("7", 2, 2), ("9", 2, 1)]
