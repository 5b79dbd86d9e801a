"""Salvage, compaction, migration, equality indexes and erasure, checked
against hand-made cells and results computed in Python.

The master key, cells, files and uploads built here are made up for the tests.
"""

from __future__ import annotations

import csv
import glob
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldseal.operators.columns import encrypt_columns, random_key
from fieldseal.operators.keyring import generate_keyring
from fieldseal.plans import unsealing
from fieldseal.plans.common import PROTECTED, table
from fieldseal.plans.equality_index import equality_index_seal
from fieldseal.plans.erasure import erase_people
from fieldseal.plans.upkeep import bundle_files, damaged_cell_salvage, migrate_to_envelopes
from tests.test_cells import MASTER, E, P, T, W


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_salvage_uses_keys_of_the_same_file_and_column(spark, tmp_path):
    value = "900-00-0001"
    cases = [  # file, ssn cell, card cell, what the ssn cell gives back
        ("a", f"{W}::{P}", None, None),
        ("a", f"!!!!::{P}", f"!!!!::{P}", ("bad_key_encoding", value)),
        ("a", P, None, ("bad_format", value)),
        ("a", f"{W}::{P}::x", None, ("bad_format", value)),
        ("a", f"{W}:::{P}", None, ("bad_payload_encoding", value)),
        ("a", f"AAAA::{E.rstrip('=')}", None, ("key_unavailable", "")),
        ("a", f"{W}::{T}", None, ("auth_failed", None)),
        ("a", f"{W}::{P[:-4]}", None, ("auth_failed", None)),
        ("a", "", None, ("bad_format", None)),
        ("b", f"!!!!::{P}", None, ("bad_key_encoding", None)),
    ]
    rows = [(i, path, "x", ssn, card, None) for i, (path, ssn, card, _) in enumerate(cases)]
    schema = "record_id long, source_path string, first_last_name string, ssn string, credit_card_number string, loaded_at timestamp_ntz"
    folder = str(tmp_path)
    spark.createDataFrame(rows + rows[1:3], schema).write.parquet(f"{folder}/sealed_records.parquet")
    spark.createDataFrame([("mk-test", MASTER)], "key_id string, master_key binary").write.parquet(f"{folder}/master_keys.parquet")

    got = {(r.record_id, r.column_name): (r.status, r.recovered, r.value) for r in damaged_cell_salvage(spark, folder, f"{folder}/out").collect()}
    expected = {(i, "ssn"): (c[3][0], c[3][1] is not None, c[3][1]) for i, c in enumerate(cases) if c[3]}
    expected[(1, "credit_card_number")] = ("bad_key_encoding", False, None)
    assert got == expected

    spark.read.parquet(f"{folder}/out/sealed").write.parquet(f"{folder}/again/sealed_records.parquet")
    spark.read.parquet(f"{folder}/master_keys.parquet").write.parquet(f"{folder}/again/master_keys.parquet")
    statuses = {r.record_id: r.ssn_status for r in unsealing.decrypt_status(spark, f"{folder}/again").collect()}
    assert statuses == {i: "ok" if not c[3] or c[3][1] is not None else c[3][0] for i, c in enumerate(cases)}
    kept = {r.record_id: r.ssn for r in spark.read.parquet(f"{folder}/out/sealed").collect()}
    assert all(kept[i] == c[1] for i, c in enumerate(cases) if not c[3] or c[3][1] is None)


def test_bundles_fit_and_merge_whatever_can_be_merged(spark):
    draw, target = random.Random(5), 1000
    sets = [[], [0], [400, 600], [450, 600], [501, 502, 499], [501, 500], [900, 950, 101], [1001, 5], [125] * 17]
    sets += [[draw.choice((draw.randint(0, 1100), draw.randint(0, 60))) for _ in range(draw.randint(2, 40))] for _ in range(4)]
    for sizes in sets:
        files = spark.createDataFrame([(f"f{i}", s) for i, s in enumerate(sizes)], "file string, bytes long")
        found = bundle_files(files, target).collect()
        assert len({r.file for r in found}) == len(found)
        bundles = Counter(r.bundle for r in found)
        for bundle, n in bundles.items():
            assert n > 1 and sum(sizes[int(r.file[1:])] for r in found if r.bundle == bundle) <= target
        assert bool(bundles) == (len(sizes) > 1 and sum(sorted(sizes)[:2]) <= target), sizes


def test_migration_leaves_no_clear_value(spark, odd, tmp_path):
    clear, keys, key = table(spark, odd, "cardholder_records"), table(spark, odd, "master_keys"), random_key()
    cells = {"ssn": "ssn_encrypted", "credit_card_number": "card_encrypted"}
    encrypt_columns(clear, PROTECTED, key, names=cells).write.parquet(str(tmp_path / "old"))
    old = spark.read.parquet(str(tmp_path / "old"))
    ring = generate_keyring(spark, keys, "mk-pci-2025", list(PROTECTED))
    got = migrate_to_envelopes(old, cells, key, ring, keys, str(tmp_path / "new"))
    size = lambda v: None if v is None else len(v.encode()) + 28
    source = clear.select("record_id", *PROTECTED).collect()
    assert counted(got) == Counter((i, s, c, size(s), size(c)) for i, s, c in source)

    new = spark.read.parquet(str(tmp_path / "new"))
    assert new.columns == clear.columns
    assert new.filter(" OR ".join(f"{c} NOT LIKE '%::%'" for c in PROTECTED)).isEmpty()
    assert counted(new.drop(*PROTECTED)) == counted(clear.drop(*PROTECTED))
    with pytest.raises(Exception, match="does not decrypt"):
        migrate_to_envelopes(old, cells, random_key(), ring, keys, str(tmp_path / "failed"))


def test_equal_values_have_equal_indexes(spark, odd, tmp_path):
    key = str(tmp_path / "key")
    rows = equality_index_seal(spark, odd, index_key=key).collect()
    bare = lambda v: re.sub("[ -]", "", v or "") or None
    source = {r.record_id: (bare(r.ssn), bare(r.credit_card_number)) for r in table(spark, odd, "cardholder_records").collect()}
    assert sorted(r.record_id for r in rows) == sorted(source)
    for k, (index, records) in enumerate((("ssn_index", "ssn_records"), ("card_index", "card_records"))):
        sharing = Counter(v[k] for v in source.values())
        assert all(r[records] == (sharing[source[r.record_id][k]] if source[r.record_id][k] else 0) for r in rows)
        pairs = {(source[r.record_id][k], r[index]) for r in rows}
        assert len(pairs) == len({v for v, _ in pairs}) == len({i for _, i in pairs})
        assert (None, None) in pairs or None not in sharing
    assert set(equality_index_seal(spark, odd, index_key=key).collect()) == set(rows)
    other = equality_index_seal(spark, odd).collect()
    assert not {r.ssn_index for r in other} & {r.ssn_index for r in rows} - {None}
    assert spark.read.parquet(key).columns == ["column_name", "key_id", "wrapped_key"]


def test_erasure_reaches_all_three_stores(spark, odd, tmp_path):
    clear, sealed, files, keys = (table(spark, odd, n) for n in ("cardholder_records", "sealed_records", "landing_files", "master_keys"))
    made_up = [
        (900_001, "x.csv", "﻿ssn,Name\r\n123-45-6789,a\r\n\r\n,b\r\n123 45 6789", None),
        (900_002, "y.csv", "name\n123456789\n", None),
        (900_003, "z.csv", "ssn\n123456789\n000-00-0000\n123456789,too,many\n1234567890\n", None),
    ]
    files = files.union(spark.createDataFrame(made_up, files.schema.simpleString().removeprefix("struct<").removesuffix(">")))
    opened = unsealing.envelope_try_decrypt(spark, odd).collect()
    def person(ssn):
        digits = re.sub("[ -]", "", ssn or "")
        return digits if re.fullmatch("[0-9]{9}", digits) and int(digits) else None

    sealed_person = next(r.ssn for r in opened if person(r.ssn))
    more = spark.createDataFrame([("123-45-6789",), ("000-00-0000",), (None,), (sealed_person,)], "ssn string")
    requests = clear.filter(~F.col("card_active")).select("ssn").union(more)
    asked = {person(r.ssn) for r in requests.collect()} - {None}
    expected = {("cardholder_records", r.record_id, None) for r in clear.collect() if person(r.ssn) in asked}
    expected |= {("sealed_records", r.record_id, None) for r in opened if person(r.ssn) in asked}
    bodies = {}
    for f in files.collect():
        lines = re.findall("[^\n]*\n|[^\n]+", f.body)
        names = [n.strip().lower() for n in next(csv.reader([lines[0].lstrip("﻿").rstrip("\r\n")]), [])] if lines else []
        gone = set()
        for number, line in enumerate(lines[1:], 2):
            fields = next(csv.reader([line.rstrip("\r\n")]), [])
            at = names.index("ssn") if "ssn" in names else len(fields)
            if at < len(fields) and person(fields[at]) in asked:
                gone.add(number)
        expected |= {("landing_files", f.file_id, n) for n in gone}
        bodies[f.file_id] = "".join(line for n, line in enumerate(lines, 1) if n not in gone)
    assert {("landing_files", 900_001, 2), ("landing_files", 900_001, 5), ("landing_files", 900_003, 4)} <= expected

    out = str(tmp_path)
    got = erase_people(requests, clear, sealed, files, keys, out).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected
    for store, rows, name in (("cardholder_records", clear, "clear"), ("sealed_records", sealed, "sealed")):
        gone = [i for s, i, _ in expected if s == store]
        assert gone and counted(spark.read.parquet(f"{out}/{name}")) == counted(rows.filter(~F.col("record_id").isin(gone)))
    assert {r.file_id: r.body for r in spark.read.parquet(f"{out}/uploads").collect()} == bodies
