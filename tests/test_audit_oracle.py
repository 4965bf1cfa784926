"""Delivery audits and batch checks against their DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tables import data_dir, duck
from tillroll.operators import audit_sql as A
from tillroll.plans import checks_sql as C
from tillroll.plans import jobs

CASES = {
    "file_manifest": A.FILE_MANIFEST_SQL,
    "late_arrivals": A.LATE_ARRIVALS_SQL,
    "duplicate_deliveries": A.DUPLICATE_DELIVERIES_SQL,
    "sale_header_conflicts": A.SALE_HEADER_CONFLICTS_SQL,
    "channel_campaign_conflicts": A.CHANNEL_CAMPAIGN_CONFLICTS_SQL,
    "email_changes": A.EMAIL_CHANGES_SQL,
    "label_variants": A.LABEL_VARIANTS_SQL,
    "derived_field_audit": A.DERIVED_FIELD_AUDIT_SQL,
    "days_to_reload": A.DAYS_TO_RELOAD_SQL,
    "violations_by_day": C.VIOLATIONS_BY_DAY_SQL,
    "validate_batch": C.FIRST_BROKEN_DAY_VIOLATIONS_SQL,
    "check_known_state": C.CHECK_KNOWN_STATE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    path = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck(path), CASES[name])
