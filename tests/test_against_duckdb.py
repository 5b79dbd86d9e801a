"""Jobs compared with equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fieldseal.plans import key_audits, sealing, secrets, unsealing, uploads, warehouse
from tests.helpers import duckdb_rows, normalised

CASES = {
    "csv_sink": (warehouse.csv_sink, warehouse.CSV_SINK_SQL),
    "sealed_csv_export": (warehouse.sealed_csv_export, warehouse.SEALED_CSV_EXPORT_SQL),
    "table_scan": (unsealing.table_scan, unsealing.TABLE_SCAN_SQL),
    "csv_header_validation": (uploads.csv_header_validation, uploads.CSV_HEADER_VALIDATION_SQL),
    "landing_file_dedup": (uploads.landing_file_dedup, uploads.LANDING_FILE_DEDUP_SQL),
    "redelivery_dedup": (sealing.redelivery_dedup, sealing.REDELIVERY_DEDUP_SQL),
    "late_record_routing": (sealing.late_record_routing, sealing.LATE_RECORD_ROUTING_SQL),
    "grant_consistency_check": (key_audits.grant_consistency_check, key_audits.GRANT_CONSISTENCY_CHECK_SQL),
    "data_key_volume_check": (key_audits.data_key_volume_check, key_audits.DATA_KEY_VOLUME_CHECK_SQL),
    "reloaded_batch_detection": (key_audits.reloaded_batch_detection, key_audits.RELOADED_BATCH_DETECTION_SQL),
    "ciphertext_length_profile": (key_audits.ciphertext_length_profile, key_audits.CIPHERTEXT_LENGTH_PROFILE_SQL),
    "envelope_inspect": (key_audits.envelope_inspect, key_audits.ENVELOPE_INSPECT_SQL),
    "nonce_reuse_audit": (key_audits.nonce_reuse_audit, key_audits.NONCE_REUSE_AUDIT_SQL),
    "passphrase_reuse_audit": (secrets.passphrase_reuse_audit, secrets.PASSPHRASE_REUSE_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert normalised(job(spark, tables_dir).collect()) == normalised(duckdb_rows(tables_dir, sql))
