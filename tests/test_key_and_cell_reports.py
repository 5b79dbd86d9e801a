"""Reports on keys and cells against values worked out in Python, on the given
tables and on small hand-made ones."""

from __future__ import annotations

import base64
import datetime
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldseal.functions.codec import unwrap_key
from fieldseal.operators.envelope import unseal
from fieldseal.operators.keyring import generate_keyring, master_key_of
from fieldseal.plans import key_audits, sealing, unsealing, uploads
from fieldseal.plans.common import PROTECTED, table
from fieldseal.streaming import jobs as streaming


@pytest.fixture(scope="module", params=["small", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def statuses(spark, tables_dir, key_ids=None):
    """(record_id, source_path, loaded_at, column, status, value) of every cell under some of the keys."""
    keys = table(spark, tables_dir, "master_keys")
    if key_ids is not None:
        keys = keys.filter(F.col("key_id").isin(list(key_ids)))
    names = {c: f"{c}_status" for c in PROTECTED}
    rows = unseal(table(spark, tables_dir, "sealed_records"), PROTECTED, keys, status_names=names).collect()
    return [(r.record_id, r.source_path, r.loaded_at, c, r[f"{c}_status"], r[c]) for r in rows for c in PROTECTED]


def with_a_second_name(spark, tables_dir, folder):
    """The tables with the key 'mk-pci-eu' also known as 'mk-a-copy', which one more reader holds."""
    keys, grants = table(spark, tables_dir, "master_keys"), table(spark, tables_dir, "key_grants")
    copy = keys.filter("key_id = 'mk-pci-eu'").withColumn("key_id", F.lit("mk-a-copy"))
    keys.union(copy).write.parquet(f"{folder}/master_keys.parquet")
    grants.union(grants.limit(1).withColumns({"reader": F.lit("copy holder"), "key_id": F.lit("mk-a-copy")})).write.parquet(f"{folder}/key_grants.parquet")
    table(spark, tables_dir, "sealed_records").write.parquet(f"{folder}/sealed_records.parquet")
    return str(folder)


def check_access(spark, tables_dir):
    matrix = {(r.reader, r.column_name): r for r in unsealing.reader_access_matrix(spark, tables_dir).collect()}
    for reader in {r for r, _ in matrix}:
        counts = defaultdict(Counter)
        for r in unsealing.scoped_decrypt(spark, tables_dir, reader=reader).collect():
            counts["ssn"][r.ssn_status] += 1
            counts["credit_card_number"][r.card_status] += 1
        for c in PROTECTED:
            ok, locked, null = (counts[c][s] for s in ("ok", "key_unavailable", "null"))
            assert tuple(matrix[reader, c])[2:] == (ok, locked, sum(counts[c].values()) - ok - locked - null, null)


def test_readers_open_what_a_scoped_decrypt_opens(spark, tables_dir):
    check_access(spark, tables_dir)


def test_a_key_with_two_names_opens_cells_under_both(spark, small, tmp_path):
    folder = with_a_second_name(spark, small, tmp_path)
    check_access(spark, folder)
    assert unsealing.crypto_erase_by_key(spark, folder).count() == 0


def test_withdrawing_a_key_erases_what_only_it_opens(spark, tables_dir):
    all_ids = {r.key_id for r in table(spark, tables_dir, "master_keys").collect()}
    before = Counter(statuses(spark, tables_dir))
    after = Counter(statuses(spark, tables_dir, all_ids - {"mk-pci-eu"}))
    ok = lambda found: Counter(x[1] for x in found.elements() if x[4] == "ok")
    erased, rest = ok(before) - ok(after), ok(after)
    got = {r.source_path: (r.erased_cells, r.remaining_ok) for r in unsealing.crypto_erase_by_key(spark, tables_dir).collect()}
    assert got == {path: (n, rest[path]) for path, n in erased.items()}


def test_resolved_keys_count_cells_columns_and_files(spark, tables_dir):
    cells, columns, files = Counter(), defaultdict(set), defaultdict(set)
    for r in table(spark, tables_dir, "sealed_records").collect():
        for c in PROTECTED:
            parts = (r[c] or "").split("::")
            if len(parts) == 2:
                cells[parts[0]] += 1
                columns[parts[0]].add(c)
                files[parts[0]].add(r.source_path)
    got = key_audits.keyring_resolve(spark, tables_dir).collect()
    assert {r.wrapped_key: (r.cells, r.columns, r.files) for r in got} == {k: (n, sorted(columns[k]), len(files[k])) for k, n in cells.items()}
    assert len(got) == len(cells)
    keys = {r.key_id: r.master_key for r in table(spark, tables_dir, "master_keys").collect()}
    pairs = [(r.wrapped_key, r.key_id, k, keys[k]) for r in got if len(r.wrapped_key) == 80 for k in keys]
    tried = spark.createDataFrame(pairs, "w string, named string, tried string, mk binary")
    for r in tried.select("named", "tried", unwrap_key(F.try_to_binary("w", F.lit("base64")), F.col("mk")).isNotNull().alias("opens")).collect():
        assert r.opens == (r.named == r.tried)


def test_fresh_keys_differ_and_open_under_their_master_key(spark, small):
    facts = key_audits.keyring_generate(spark, small).collect()
    assert [tuple(r) for r in facts] == [(c, "mk-pci-2025", 32, 60, True, 2) for c in PROTECTED]
    keys = table(spark, small, "master_keys")
    rings = [generate_keyring(spark, keys, "mk-pci-2025", ["a", "b", "c"]).frame for _ in range(2)]
    opened = [{r.column_name: (bytes(r.k), bytes(r.data_key)) for r in ring.withColumn("k", unwrap_key(F.unbase64("wrapped_key"), master_key_of(keys, "mk-pci-2025"))).collect()} for ring in rings]
    assert all(a == b for ring in opened for a, b in ring.values())
    assert len({k for ring in opened for k, _ in ring.values()}) == 6
    for key_id, columns in (("mk-pci-2025", []), ("mk-pci-2025", ["a", "a"]), ("", ["a"])):
        with pytest.raises(ValueError):
            generate_keyring(spark, keys, key_id, columns)
    with pytest.raises(Exception, match="not in the key table"):
        generate_keyring(spark, keys, "no such key", ["a"])


def test_first_row_gives_a_value_a_null_or_fails(spark, small, tmp_path):
    values = {r.ssn for r in table(spark, small, "sealed_records").collect()}
    assert unsealing.first_row(spark, small).collect()[0].value in values
    spark.createDataFrame([(None,)], "ssn string").write.parquet(f"{tmp_path}/null/sealed_records.parquet")
    assert [r.value for r in unsealing.first_row(spark, f"{tmp_path}/null").collect()] == [None]
    spark.createDataFrame([], "ssn string").write.parquet(f"{tmp_path}/empty/sealed_records.parquet")
    with pytest.raises(Exception, match="has no rows"):
        unsealing.first_row(spark, f"{tmp_path}/empty").collect()
    with pytest.raises(ValueError):
        unsealing.first_row(spark, small, column="no such column")


def test_rewrapped_cells_keep_payloads_even_without_a_separator(spark, tables_dir):
    shown = key_audits.key_rotation_rewrap(spark, tables_dir).collect()
    cells = table(spark, tables_dir, "sealed_records").select("record_id", *PROTECTED).collect()
    expected = Counter((r.record_id, None if r.ssn is None else True, None if r.credit_card_number is None else True) for r in cells)
    assert Counter((r.record_id, r.ssn_payload_kept, r.card_payload_kept) for r in shown) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_hours_do_not_depend_on_the_session_time_zone(spark, small, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        counted = streaming.stream_status_by_hour(spark, small)
        assert dict(counted.dtypes)["hour"] == "timestamp_ntz"
        got = {(r.hour, r.column_name, r.status): r.cells for r in counted.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    cut = lambda t: t.replace(minute=0, second=0, microsecond=0)
    assert got == Counter((cut(t), c, s) for _, _, t, c, s, _ in statuses(spark, small))


def test_path_scan_counts_the_lines_that_the_upload_scan_reads(spark, tmp_path):
    header = "first_last_name,ssn,credit_card_number"
    bodies = {  # made up: odd line ends, blanks and quotes
        "lone-cr": f"{header}\nc\rd,1,2\ne,3,4\r\n",
        "blanks": f"{header}\r\n   \n\r\n\na,1,2",
        "quotes": f'﻿ First_Last_Name ,SSN,credit_card_number\n"a,b",1,2\n"x ""y""",1,2,3\n',
        "header-only": header,
        "other": "a,b\n1,2",
    }
    now = datetime.datetime(2025, 1, 1)
    rows = [(i, path, body, now) for i, (path, body) in enumerate(bodies.items())]
    spark.createDataFrame(rows, "file_id long, path string, body string, arrived_at timestamp_ntz").write.parquet(f"{tmp_path}/landing_files.parquet")
    got = {r.path: (r.rows, r.malformed) for r in uploads.csv_scan_paths(spark, str(tmp_path)).collect()}
    assert got == {"lone-cr": (2, 0), "blanks": (2, 1), "quotes": (2, 1), "header-only": (0, 0)}
    good = Counter(bodies_of[r.file_id] for bodies_of in [list(bodies)] for r in uploads.csv_scan(spark, str(tmp_path)).collect())
    held = Counter(bodies_of[r.file_id] for bodies_of in [list(bodies)] for r in uploads.csv_line_quarantine(spark, str(tmp_path)).collect())
    assert {p: (good[p] + held[p], held[p]) for p in got} == got


def test_line_breaks_leave_cells_and_nothing_else(spark, tables_dir):
    source = table(spark, tables_dir, "sealed_records").collect()
    joined = lambda cell: None if cell is None else cell.replace("\r", "").replace("\n", "")
    broken = lambda cell: None if cell is None else joined(cell) != cell
    expected = Counter((r.record_id, broken(r.ssn), broken(r.credit_card_number), True, True, joined(r.ssn), joined(r.credit_card_number)) for r in source)
    assert Counter(tuple(r) for r in unsealing.cell_line_break_repair(spark, tables_dir).collect()) == expected


def test_stored_cells_reveal_no_value(spark, tables_dir):
    source = table(spark, tables_dir, "cardholder_records").collect()
    got = {tuple(r) for r in sealing.plaintext_exposure_check(spark, tables_dir).collect()}
    filled = {c: sum(r[c] is not None for r in source) for c in PROTECTED}
    assert got == {(c, n, True, n, 0) for c, n in filled.items()}


def plain_bytes(cell):
    parts = (cell or "").split("::")
    payload = re.sub("[\r\n]", "", parts[1]) if len(parts) == 2 else "-"
    sealed = len(base64.b64decode(payload)) if len(payload) % 4 == 0 and re.fullmatch("[A-Za-z0-9+/]*={0,2}", payload) else 0
    return sealed - 28 if sealed >= 28 else None


def test_length_quantiles_lie_within_the_rank_error(spark, tables_dir):
    cells = table(spark, tables_dir, "sealed_records").collect()
    for r in key_audits.payload_length_quantiles(spark, tables_dir).collect():
        values = sorted(n for c in cells if (n := plain_bytes(c[r.column_name])) is not None)
        assert (r.cells, r.max_bytes) == (len(values), values[-1])
        for q, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = sum(v < found for v in values), sum(v <= found for v in values)
            assert found in values and low - 0.01 * len(values) <= q * len(values) <= high + 0.01 * len(values)


def test_months_hold_every_record_once(spark, tables_dir):
    months = Counter()
    for record_id, opened in {(r.record_id, r.opened_at) for r in table(spark, tables_dir, "cardholder_records").collect()}:
        months[opened and opened.date().replace(day=1)] += 1
    got = {r.opened_month: (r.rows, r.recovered) for r in sealing.partitioned_seal_write(spark, tables_dir).collect()}
    assert got == {month: (n, n) for month, n in months.items()}


def test_one_sampled_key_opens_only_its_own_cells(spark, small):
    right = {(r.record_id, c): r[c] for r in unsealing.envelope_try_decrypt(spark, small).collect() for c in PROTECTED}
    got = unsealing.first_cell_key_decrypt(spark, small).collect()
    assert len(got) == table(spark, small, "sealed_records").count()
    assert all(r[c] in (None, right[r.record_id, c]) for r in got for c in PROTECTED)
