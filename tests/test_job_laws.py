"""Jobs without equivalent SQL, checked against the laws they promise and
against brute-force results computed in Python from their own outputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fieldseal.plans import key_audits, sealing, secrets, unsealing, uploads
from fieldseal.plans.common import table
from fieldseal.streaming import jobs as streaming


@pytest.fixture(scope="module", params=["small", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_group_keys_erase_exactly_one_group(spark, tables_dir):
    rows = sealing.group_key_seal(spark, tables_dir).collect()
    discarded = min(r.source_path for r in rows)
    assert sum(r.rows for r in rows) == table(spark, tables_dir, "cardholder_records").count()
    for r in rows:
        assert r.readable == (0 if r.source_path == discarded else r.rows)
        assert r.keys in (0, 1)


def test_bound_cells_do_not_open_elsewhere(spark, tables_dir):
    for r in sealing.bound_cell_seal(spark, tables_dir).collect():
        assert r.ssn_ok in (True, None) and r.card_ok in (True, None)
        assert r.swapped_ssn_opens in (False, None)


def test_long_text_survives_csv(spark, tables_dir):
    source = {r.record_id: r.notes for r in table(spark, tables_dir, "cardholder_records").collect()}
    for r in sealing.long_text_roundtrip(spark, tables_dir).collect():
        text = source[r.record_id]
        assert r.notes == text
        assert r.stored_has_break in (False, None)
        expected = None if text is None else 82 + 4 * math.ceil((len(text.encode()) + 28) / 3)
        assert r.stored_len == expected


def test_typed_columns_round_trip(spark, tables_dir):
    cols = ["record_id", "birth_date", "credit_limit", "opened_at", "card_active"]
    source = sorted(tuple(r) for r in table(spark, tables_dir, "cardholder_records").select(*cols).collect())
    got = sorted(tuple(r) for r in sealing.typed_column_roundtrip(spark, tables_dir).collect())
    assert got == source


def test_envelope_round_trip_is_identical(spark, tables_dir):
    r = sealing.envelope_roundtrip_verify(spark, tables_dir).collect()[0]
    assert r.identical and r.missing == 0 and r.extra == 0 and r.rows_in == r.rows_out


def test_status_counts_agree_across_jobs(spark, tables_dir):
    sealed = table(spark, tables_dir, "sealed_records")
    n = sealed.count()
    statuses = defaultdict(int)
    for r in unsealing.decrypt_status(spark, tables_dir).collect():
        statuses[("ssn", r.ssn_status)] += 1
        statuses[("credit_card_number", r.card_status)] += 1
    summary = unsealing.decrypt_failure_summary(spark, tables_dir)
    totals = {(r.column_name, r.status): r.c for r in summary.groupBy("column_name", "status").agg(F.sum("cells").alias("c")).collect()}
    assert totals == dict(statuses)
    per_path = summary.groupBy("source_path", "column_name").agg(F.sum("cells").alias("c")).collect()
    rows = {r.source_path: r["count"] for r in sealed.groupBy("source_path").count().collect()}
    assert all(r.c == rows[r.source_path] for r in per_path)
    for r in unsealing.reader_access_matrix(spark, tables_dir).collect():
        assert r.ok_cells + r.locked_cells + r.other_cells + r.null_cells == n
    quarantined = unsealing.quarantine_undecryptable(spark, tables_dir).count()
    assert quarantined == sum(v for (_, s), v in statuses.items() if s not in ("ok", "null"))


def test_reports_match_brute_force(spark, tables_dir):
    sealed = table(spark, tables_dir, "sealed_records")
    clear = table(spark, tables_dir, "cardholder_records")
    opened = unsealing.envelope_try_decrypt(spark, tables_dir).collect()
    path_of = {r.record_id: r.source_path for r in sealed.collect()}

    records, rows, files = defaultdict(set), defaultdict(int), defaultdict(set)
    for r in opened:
        if r.ssn is not None:
            records[r.ssn].add(r.record_id)
            rows[r.ssn] += 1
            files[r.ssn].add(path_of[r.record_id])
    expected = {(k, len(records[k]), rows[k], len(files[k])) for k in records if len(records[k]) >= 2}
    assert {tuple(r) for r in unsealing.ssn_value_frequency(spark, tables_dir).collect()} == expected

    def digits(v):
        if v is None:
            return None
        d = re.sub("[ -]", "", v)
        return d if re.fullmatch("[0-9]{12,}", d) else None

    sealed_digits = defaultdict(set)
    for r in opened:
        if digits(r.credit_card_number):
            sealed_digits[digits(r.credit_card_number)].add(r.record_id)
    pairs = {
        (r.record_id, s, digits(r.credit_card_number))
        for r in clear.collect()
        for s in sealed_digits.get(digits(r.credit_card_number), ())
    }
    assert {tuple(r) for r in unsealing.sealed_clear_card_match(spark, tables_dir).collect()} == pairs

    exact, decrypted = defaultdict(set), defaultdict(int)
    for r in opened:
        if r.credit_card_number is not None:
            exact[path_of[r.record_id]].add(r.credit_card_number)
            decrypted[path_of[r.record_id]] += 1
    for r in unsealing.approx_distinct_cards_per_file(spark, tables_dir).collect():
        assert r.decrypted == decrypted.get(r.source_path, 0)
        assert r.approx_distinct <= r.decrypted
        assert abs(r.approx_distinct - len(exact[r.source_path])) <= 0.05 * max(1, len(exact[r.source_path]))


def test_rotations_keep_plaintexts(spark, tables_dir):
    for r in key_audits.key_rotation_rewrap(spark, tables_dir).collect():
        assert r.ssn_same in (True, None) and r.card_same in (True, None)
        assert r.ssn_payload_kept in (True, None) and r.card_payload_kept in (True, None)
    rows = key_audits.reseal_fresh_data_keys(spark, tables_dir).collect()
    assert len({r.keys_made for r in rows}) <= 1
    for r in rows:
        assert r.ssn_plain_kept in (True, None) and r.card_plain_kept in (True, None)
        assert r.ssn_new_nonce in (True, None) and r.card_new_nonce in (True, None)


def test_derived_keys_reproduce(spark, tables_dir):
    passphrases = {r.secret_id: r.passphrase for r in table(spark, tables_dir, "passphrases").collect()}
    for r in secrets.derive_keys_job(spark, tables_dir).collect():
        if r.key_hex is not None:
            again = hashlib.pbkdf2_hmac("sha256", passphrases[r.secret_id].encode(), bytes(r.salt), 100_000, 32)
            assert again.hex() == r.key_hex
        assert r.status in ("ok", "new_salt", "bad_salt", "no_passphrase")


def test_incremental_sealing_matches_one_shot(spark, tables_dir):
    one_shot = defaultdict(int)
    for r in uploads.seal_landing_uploads(spark, tables_dir).collect():
        one_shot[r.file_id] += 1
    for r in uploads.incremental_seal_restart(spark, tables_dir).collect():
        assert r.lines_sealed == one_shot.get(r.file_id, 0)


def test_streams_lose_and_repeat_nothing(spark, small):
    n = table(spark, small, "cardholder_records").count()
    sealed_rows = streaming.stream_seal_records(spark, small).collect()
    assert len(sealed_rows) == n
    assert all(r.ssn_recovered in (True, None) and r.card_recovered in (True, None) for r in sealed_rows)
    batch_rows = streaming.stream_seal_key_per_batch(spark, small).collect()
    assert len(batch_rows) == n and all(r.ssn_recovered in (True, None) for r in batch_rows)
    tolerant = sorted(tuple(r) for r in unsealing.scoped_decrypt(spark, small, reader="__nobody__").collect())
    streamed = streaming.stream_try_decrypt(spark, small).count()
    assert streamed == len(tolerant)


def _python_lines(spark, tables_dir):
    """Every upload line parsed with Python's csv module, the independent check."""
    import csv

    out = []
    for r in table(spark, tables_dir, "landing_files").collect():
        body = r.body[1:] if r.body.startswith("﻿") else r.body
        lines = body.split("\n")
        names = [h.strip().lower() for h in next(csv.reader([lines[0].rstrip("\r")]))]
        for number, raw in enumerate(lines[1:], start=2):
            line = raw[:-1] if raw.endswith("\r") else raw
            if line:
                out.append((r.file_id, r.path, number, names, next(csv.reader([line]))))
    return out


def test_upload_parsing_matches_python_csv(spark, tables_dir):
    expected = _python_lines(spark, tables_dir)
    exact = ["first_last_name", "ssn", "credit_card_number"]
    scan = {(f, n, *fields) for f, _, n, names, fields in expected if names == exact and len(fields) == 3}
    assert {tuple(r) for r in uploads.csv_scan(spark, tables_dir).collect()} == scan
    bad = {
        (f, n, "too_few_fields" if len(fields) < len(names) else "too_many_fields", len(fields), len(names))
        for f, _, n, names, fields in expected
        if len(fields) != len(names)
    }
    assert {tuple(r) for r in uploads.csv_line_quarantine(spark, tables_dir).collect()} == bad


def test_csv_scan_paths_counts_every_line(spark, tables_dir):
    exact = ["first_last_name", "ssn", "credit_card_number"]
    rows, malformed = defaultdict(int), defaultdict(int)
    seen = {}
    for f, path, n, names, fields in _python_lines(spark, tables_dir):
        if names == exact and seen.setdefault(path, f) == f:
            rows[path] += 1
            malformed[path] += len(fields) != 3
    got = {r.path: (r.rows, r.malformed) for r in uploads.csv_scan_paths(spark, tables_dir).collect()}
    assert {p: v for p, v in got.items() if v != (0, 0)} == {p: (rows[p], malformed[p]) for p in rows}


def _cell_len(value):
    return None if value is None else 4 * math.ceil((len(value.encode()) + 28) / 3)


def test_sql_and_warehouse_jobs_match_statuses(spark, tables_dir):
    from collections import Counter

    from fieldseal.functions.status import MESSAGES
    from fieldseal.plans import warehouse

    sealed = table(spark, tables_dir, "sealed_records").collect()
    opened = {}
    for r in unsealing.unseal_sealed_table(spark, tables_dir).collect():
        opened.setdefault(r.record_id, (r.ssn, r.ssn_status, r.credit_card_number, r.card_status))

    def text(value, status):
        return value if status == "ok" else (None if status == "null" else MESSAGES[status])

    def row(r):
        v = opened[r.record_id]
        return (r.first_last_name, text(v[0], v[1]), text(v[2], v[3]))

    expected = Counter(row(r) for r in sealed)
    assert Counter(tuple(r) for r in warehouse.sql_decrypt_column(spark, tables_dir).collect()) == expected
    live = warehouse.sql_function_live_keys(spark, tables_dir).collect()
    assert Counter((r.first_last_name, r.decrypted_ssn, r.decrypted_credit_card_number) for r in live if r.key_store == "all keys") == expected
    fits = [r for r in sealed if r.first_last_name is None or len(r.first_last_name) <= 256]
    assert Counter(tuple(r) for r in warehouse.load_and_query_sealed(spark, tables_dir).collect()) == Counter(row(r) for r in fits)
    per_file = defaultdict(lambda: [0, 0])
    for r in sealed:
        per_file[r.source_path][0 if r in fits else 1] += 1
    assert {r.source_path: [r.loaded, r.rejected] for r in warehouse.table_load(spark, tables_dir).collect()} == dict(per_file)


def test_sealing_jobs_keep_values_and_lengths(spark, tables_dir):
    source = {r.record_id: r for r in table(spark, tables_dir, "cardholder_records").collect()}
    for r in sealing.encrypt_with_key(spark, tables_dir).collect():
        assert r.ssn_len == _cell_len(source[r.record_id].ssn)
        assert r.card_len == _cell_len(source[r.record_id].credit_card_number)
    rows = sealing.envelope_encrypt(spark, tables_dir).collect()
    for c in ("ssn", "credit_card_number"):
        headers = {getattr(r, c).split("::")[0] for r in rows if getattr(r, c) is not None}
        assert len(headers) <= 1 and all(len(h) == 80 for h in headers)
        for r in rows:
            cell, value = getattr(r, c), getattr(source[r.record_id], c)
            assert (cell is None) == (value is None)
            assert cell is None or len(cell.split("::")[1]) == _cell_len(value)
    for r in sealing.supplied_key_roundtrip(spark, tables_dir).collect():
        s = source[r.record_id]
        assert (r.ssn, r.credit_card_number) == (s.ssn, s.credit_card_number)
        assert r.ssn_cell_len == _cell_len(s.ssn) and r.card_cell_len == _cell_len(s.credit_card_number) and r.differs
    for r in secrets.derived_key_roundtrip(spark, tables_dir).collect():
        s = source[r.record_id]
        assert (r.ssn, r.credit_card_number, r.other_salt_opens) == (s.ssn, s.credit_card_number, False)


def test_preview_is_the_first_decrypted_rows(spark, tables_dir):
    opened = sorted(tuple(r) for r in unsealing.envelope_try_decrypt(spark, tables_dir).collect())
    assert [tuple(r) for r in unsealing.preview(spark, tables_dir).collect()] == opened[:20]


def test_key_age_report_agrees_with_key_usage(spark, tables_dir):
    usage = {r.key_id: (r.cells, r.files) for r in key_audits.key_usage_report(spark, tables_dir).collect() if r.key_id}
    keys = {r.key_id for r in table(spark, tables_dir, "master_keys").collect()}
    rows = key_audits.key_age_report(spark, tables_dir, policy_days=365).collect()
    assert {r.key_id for r in rows} == keys
    for r in rows:
        assert (r.cells, r.files) == usage.get(r.key_id, (0, 0))
        assert r.rotation_due == (r.age_days > 365)
