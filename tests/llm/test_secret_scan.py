"""All credentials here are made up for the tests."""

import hashlib
import re

from fieldseal.llm.secret_scan import find_secrets, literal_spans, redact_secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def reference(text: str) -> list[tuple[int, int, str]]:
    spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(spans + [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_fixed_patterns(spark):
    texts = [
        None, "", "password=short", "password=short1", "PassWord' : \"abc.def/==\" é token=123456",
        "AKIA" + "A1" * 8 + " AKIA" + "A1" * 7 + " AKIAAKIA" + "Z" * 14, "f" * 24 + " " + "0" * 23 + "G" + "ab12" * 9,
        "secret=secret=abcdef token=" + "c0ffee" * 5,
    ]
    documents = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, secrets string")
    for row in find_secrets(documents).collect():
        spans = [s for _, _, s in reference(texts[row.doc_id] or "")]
        counts = [sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")]
        assert [row.secrets.n_assign, row.secrets.n_access, row.secrets.n_hex] == counts
        assert row.secrets.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.secrets.spans.split(",")) | {""}


def test_constants_reach_sensitive_names():
    text = 'first = "q8Zr2LmX71"\nsecond = first\ndb_passphrase: second\ntitle = "q8Zr2LmX72"\n'
    assert [text[a:b] for a, _, b in literal_spans(text)] == ["q8Zr2LmX71"]
    assert literal_spans("db_passphrase = '<your passphrase>'") == []


def test_literals_behind_types_and_second_names(spark):
    for text in (
        'db_pwd: str = "Tr0ub4dor99"', "db_pwd: Optional[str] | None = 'Tr0ub4dor99'", "let db_pwd: &'static str = \"Tr0ub4dor99\";",
        "env: DB_PWD='Tr0ub4dor99'", 'a = db_pwd = "Tr0ub4dor99"', 'db_pwd = a = "Tr0ub4dor99"', "url: http://x/?a=1&db_pwd=Tr0ub4dor99&b=2",
        "db_pwd: Tr0ub4dor99 = old",
    ):
        assert [text[a:b] for a, _, b in literal_spans(text)] == ["Tr0ub4dor99"], text
    assert literal_spans('title: string = "q8Zr2LmX72"\ndb_pwd: string\n') == []
    assert len(literal_spans("db_pwd=" * 100_000 + "|db_pwd:1" * 100_000)) <= 2
    documents = spark.createDataFrame([(1, 'password: string = "hunter2abc"')], "doc_id int, text string")
    assert "hunter2abc" not in redact_secrets(spark, documents, "").first().text


def test_literals_in_any_notation(spark):
    for text in (
        'cfg["db_pwd"] = "Tr0ub4dor99"', "os.environ['DB_PASSWORD'] = 'Tr0ub4dor99'", "db_pwd = `Tr0ub4dor99`", 'db_pwd = b"Tr0ub4dor99"',
        'db_pwd = """Tr0ub4dor99"""', "db_pwd = '''\n  Tr0ub4dor99\n'''", 'x = "Tr0ub" + "4dor99"\ndb_pwd = x', 'db_pwd = x\nx = "Tr0ub4dor99"',
        'db_pwd = x\nx = y\ny = "Tr0ub4dor99"', 'db_pwd = ("Tr0ub"\n    "4dor99")', 'db_pwd = "Tr0ub" \\\n  "4dor99"', 'db_pwd =\n    "Tr0ub4dor99"',
        "db_pwd: |\n  Tr0ub4dor99\nname: b", "db_pwd: >-\n  Tr0ub\n  4dor99\nname: b", "db_pwd:\n  Tr0ub4dor99\nname: b",
        "private_key: |\n  -----BEGIN KEY-----\n  Tr0ub\n  4dor99\n  -----END KEY-----",
    ):
        assert "".join(text[a:b] for a, _, b in literal_spans(text)) == "Tr0ub4dor99", text
        clean = redact_secrets(spark, spark.createDataFrame([(1, text)], "doc_id int, text string"), "").first().text if "environ" in text else ""
        assert "4dor99" not in clean
    escaped = r'password = "ab12\"cdefgh123"'
    assert [escaped[a:b] for a, _, b in literal_spans(escaped)] == [r'ab12\"cdefgh123']


def test_clean_code_has_no_secrets():
    for text in (
        "secrets:\n  name: my-app-secret\n  path: /x/y/z1234\n", "auth:\n  enabled:\n    value: 12\n", 'password = input\nprint("hello world")',
        "password = `cat /run/db1/password`", "token = next(tokens)\n", 'password_help = """Enter\nthe password 12345678 here"""',
        "The secret:\n\n  Always be kind to people.\n", "def f(password, token=None):\n    x = 1\n", 'private: true\nname: "my-package-12345"\n',
    ):
        assert literal_spans(text) == [], text


def test_phrases_and_dollar_signs(spark):
    for value in ("correct horse battery staple", "$tr0ngPa55word", "$2b$12$abcdefghijklmnopqrstuv", "${DB:-Tr0ub4dor99}"):
        text = f'db_passphrase = "{value}"'
        assert [text[a:b] for a, _, b in literal_spans(text)] == [value]
    for value in ("$DB_PASSWORD2", "$dbPassword", "${DB_PASSWORD}", "${{ secrets.DB_PASSWORD }}", "{{ db_password }}"):
        assert literal_spans(f'db_passphrase = "{value}"') == []
    assert literal_spans('session_key = "the order of the day"') == []
    documents = spark.createDataFrame([(1, 'password = "correct horse battery"')], "doc_id int, text string")
    assert redact_secrets(spark, documents, "").first().text == '[SECRET]"'


def test_redaction_keeps_everything_else(spark):
    rows = [(1, "a password=hunter2x b", 1), (2, None, 2), (3, "nothing here", None), (3, "nothing here", None)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, secrets int")
    clean = redact_secrets(spark, documents, "").collect()
    assert [r.text for r in clean] == ["a [SECRET] b", None, "nothing here", "nothing here"]
    assert redact_secrets(spark, documents.limit(0), "").collect() == []
