"""Parsing of raw CSV upload bodies held in a table."""

from __future__ import annotations

from fieldseal.sources.uploads import field_named, file_lines, header_names


def test_bodies_parse_like_csv(spark):
    # A made-up upload: byte-order mark, CRLF, quoted commas and quotes, a blank line.
    body = '﻿First_Last_Name , SSN,credit_card_number\r\n"Doe, Jane",123-45-6789,4111\r\n\r\n"say ""hi""",,\r\nshort\n'
    files = spark.createDataFrame([(1, body)], "file_id bigint, body string")
    assert files.select(header_names("body")).collect()[0][0] == ["first_last_name", "ssn", "credit_card_number"]
    lines = file_lines(files).orderBy("line_no")
    out = lines.select("line_no", "field_count", field_named("first_last_name").alias("n"), field_named("ssn").alias("s")).collect()
    assert [tuple(r) for r in out] == [(2, 3, "Doe, Jane", "123-45-6789"), (4, 3, 'say "hi"', ""), (5, 1, "short", None)]
