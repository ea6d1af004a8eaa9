import pytest

from adstar.plans import quality as Q
from tests.oracle import assert_matches_sql

CASES = [
    (Q.lookup_match_rates, Q.LOOKUP_MATCH_RATES_SQL),
    (Q.unmatched_lookup_keys, Q.UNMATCHED_LOOKUP_KEYS_SQL),
    (Q.enrichment_fanout, Q.ENRICHMENT_FANOUT_SQL),
    (Q.lookup_duplicate_keys, Q.LOOKUP_DUPLICATE_KEYS_SQL),
    (Q.lookup_label_conflicts, Q.LOOKUP_LABEL_CONFLICTS_SQL),
    (Q.late_impressions, Q.LATE_IMPRESSIONS_SQL),
    (Q.delivery_completeness, Q.DELIVERY_COMPLETENESS_SQL),
    (Q.lookup_referential_integrity, Q.LOOKUP_REFERENTIAL_INTEGRITY_SQL),
    (Q.fact_hierarchy_mismatch, Q.FACT_HIERARCHY_MISMATCH_SQL),
    (Q.lookup_snapshot_changes, Q.LOOKUP_SNAPSHOT_CHANGES_SQL),
    (Q.state_code_collisions, Q.STATE_CODE_COLLISIONS_SQL),
    (Q.os_key_collisions, Q.OS_KEY_COLLISIONS_SQL),
    (Q.impression_validation_quarantine, Q.VALIDATION_QUARANTINE_SQL),
    (Q.geo_source_disagreement, Q.GEO_SOURCE_DISAGREEMENT_SQL),
    (Q.implied_exchange_rates, Q.IMPLIED_EXCHANGE_RATES_SQL),
    (Q.impression_dedup, Q.IMPRESSION_DEDUP_SQL),
    (Q.auction_id_conflicts, Q.AUCTION_ID_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_query_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)
