"""Secrets left in documents, by pattern and by the names they are assigned to.

Fixed patterns find values written right beside a telling name, access key ids
and long hexadecimal strings.  Beyond these, source and configuration syntax
is lexed into name-literal pairs: ``db_password: "..."``, ``AUTH = '...'``,
``"apiSecret": "..."``, ``config["password"] = "..."``.  A literal may be joined
from several strings or stand on the lines below its name.  A name assigned
from another name takes over its literal, so ``x = "..."`` and ``password = x``,
in either order, are found at the literal.  Each literal is scored by the most
sensitive name that it reaches.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.llm.texts import corpus_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20
KINDS = ("assign", "access", "hex", "literal")

HEAD = re.compile(r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*)(?:["'`][ \t]*\]?)?[ \t]*(?P<sign>:=|=>|[:=])[ \t]*""", re.ASCII)
# The type in ``name: type = value``.
TYPE = re.compile(
    r"""(?>(?:&(?:'\w+[ \t]+)?)?(?P<type>[A-Za-z_][\w.]*)(?:[\[<][^\n=:"']*[\]>])?(?:[ \t]*[|&?!][ \t]*[\w.]*(?:[\[<][^\n=:"']*[\]>])?)*)[ \t]*=(?![=>])[ \t]*""",
    re.ASCII,
)
# A string in any style of quotes.  The last two are for texts in which a backslash before the closing quote is no escape.
STRING = re.compile(
    r"""(?:[bBrRuUL@]{1,2}(?=["'`]))?(?:"{3}(?P<long_double>(?s:.*?))"{3}|'{3}(?P<long_single>(?s:.*?))'{3}"""
    r"""|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|`(?P<tick>[^`\n]*)`|"(?P<plain_double>[^"\n]*)"|'(?P<plain_single>[^'\n]*)')""",
)
# What may stand between strings that make up one literal: an operator, with line breaks around it, a continued line, or only blanks.
JOINT = re.compile(r"[ \t]*+(?:(?:\\?\r?\n[ \t]*+)?(?:\+|\.\.?)\s*+|\\\r?\n[ \t]*+)?")
JOINT_IN_PARENTHESES = re.compile(r"\s*+(?:(?:\+|\.\.?)\s*+)?")
# The end of a line whose value follows on the next one, further in.
BELOW = re.compile(r"(?P<block>[|>][-+0-9]*)?[ \t]*+\\?\r?\n(?P<indent>[ \t]++)(?=\S)")
BLOCK_LINE = re.compile(r"(?:-----[A-Z ]+-----|(?P<value>\S++))[ \t]*+(?:\r?\n(?P<indent>[ \t]*+)|\Z)")
IDENTIFIER = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)
BARE = re.compile(r"""[^\s"'`,;#(){}\[\]]+""", re.ASCII)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
# How strongly a part of a name says that its value is secret.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3, "apikey": 3, "token": 2, "auth": 2, "private": 2, "key": 1, "access": 1, "api": 1, "signing": 1, "session": 1}
# A variable such as $DB_PASSWORD2 or $dbPassword has no digits between small letters, unlike many passwords that begin with "$".
PLACEHOLDER = re.compile(
    r"(?i)^(?:<.*>|(?-i:\$(?:[A-Z_][A-Z0-9_]*|[A-Za-z_]+[0-9]*))|\$\{+[\w. ]+\}+|\$\(.*\)|\{\{.*\}\}|%.*%|x+|\*+|null|none|true|false|changeme|example|your.*|todo|test)$",
    re.ASCII,
)
MIN_LITERAL, THRESHOLD = 8, 3.5


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the fixed patterns."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def name_weight(name: str) -> int:
    """Sum of the weights of the distinct parts of a name, whatever its style."""
    return sum(SENSITIVE.get(part, 0) for part in {p.lower() for p in NAME_PART.findall(name)})


def names_secret(name: str) -> bool:
    """Whether a part of the name, such as ``password``, says by itself that the value is secret."""
    return any(SENSITIVE.get(p.lower()) == 3 for p in NAME_PART.findall(name))


def literal_weight(value: str, phrase: bool = False) -> float:
    """Up to 2 for a long mixed literal; below any threshold for placeholders,
    short values and, unless it may be a ``phrase``, values with blanks."""
    blanks = any(c.isspace() for c in value)
    if len(value) < MIN_LITERAL or PLACEHOLDER.match(value) or (blanks and not phrase):
        return -math.inf
    size = len(value)
    bits = -sum(n / size * math.log2(n / size) for n in Counter(value).values())
    return min(bits / 2, 2.0) if blanks or any(c.isdigit() for c in value) or bits > 3.5 else 0.0


Spans = tuple[tuple[int, int], ...]


def joined_strings(text: str, start: int) -> tuple[Spans, int, bool]:
    """The contents of the strings that begin at ``start`` and make up one
    literal, where the last of them ends, and whether they may be a phrase:
    text over several lines is not, nor are backticks, which may hold a command."""
    inside = text.startswith("(", start)
    joint = JOINT_IN_PARENTHESES if inside else JOINT
    spans, end, phrase = [], start, True
    piece = STRING.match(text, joint.match(text, start + 1).end() if inside else start)
    while piece:
        a, b = piece.span(piece.lastgroup)
        value = text[a:b]
        a += len(value) - len(value.lstrip())
        spans.append((a, max(a, b - len(value) + len(value.rstrip()))))
        phrase = phrase and piece.lastgroup != "tick" and "\n" not in text[slice(*spans[-1])]
        end = piece.end()
        piece = STRING.match(text, joint.match(text, end).end())
    return tuple(spans), end, phrase


def value_below(text: str, below: re.Match) -> tuple[Spans, int]:
    """The lines of one word each that stand below a name, all of a marked
    block or else a single one, and where they end.  Lines that only frame a
    key are passed over."""
    spans, end = [], below.end()
    line = BLOCK_LINE.match(text, end)
    while line:
        spans += [line.span("value")] if line["value"] else []
        end = line.end()
        line = BLOCK_LINE.match(text, line.end()) if below["block"] and line["indent"] == below["indent"] else None
    if not below["block"] and spans and text[spans[0][1] - 1] in ":,{[(":
        return (), below.end()
    return tuple(spans), end


def literal_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, "literal", end) of literals that reach a sensitive name.

    Names hold their last literal, in reading order, and a name that has none
    yet passes on what it was assigned to, so one pass over the text carries
    constants through any chain of assignments.  The search goes on at the
    start of a bare value, as that may be a name with a value of its own: in
    ``a = b = "..."`` and ``a: B="..."`` both names get the literal.
    """
    holds: dict[str, Spans] = {}
    awaited: dict[str, tuple[int, bool]] = {}
    scores: dict[Spans, int] = {}
    phrases: set[Spans] = set()
    names: list[str] = []
    weight = run_end = 0
    strong = False

    def score(spans: Spans) -> None:
        scores[spans] = max(scores.get(spans, 0), weight)

    pair = HEAD.search(text) if "=" in text or ":" in text else None
    while pair:
        names.append(pair["name"])
        passed_on, strongly = awaited.get(pair["name"], (0, False))
        weight = max(weight, name_weight(pair["name"]), passed_on)
        strong = strong or strongly or names_secret(pair["name"])
        start = pair.end()
        typed = TYPE.match(text, start) if pair["sign"] == ":" else None
        if typed:
            if start >= run_end:
                score(((start, BARE.match(text, typed.start("type")).end()),))
            weight = max(weight, name_weight(typed["type"]))
            start = typed.end()
        below = BELOW.match(text, start)
        strings, end, phrase = joined_strings(text, below.end() if below and not below["block"] else start)
        spans: Spans = ()
        if strings:
            spans = strings
            pair = HEAD.search(text, end)
        elif below:
            phrase = False
            if pair["sign"] == ":" and weight >= 2:
                spans, start = value_below(text, below)
            pair = HEAD.search(text, start)
        else:
            phrase = True
            nested = start < run_end
            if not nested and (bare := BARE.match(text, start)):
                run_end = bare.end()
            pair = HEAD.search(text, start)
            chained = pair is not None and pair.start() == start
            if start < run_end and not (nested and chained):
                # Inside a longer run, such as a query string, a value ends at the next name.
                end = min(run_end, pair.start()) if nested and pair else run_end
                end -= nested and text[end - 1] == "&"
                value = text[start:end]
                spans = holds.get(value, ((start, end),))
                if weight and value not in holds and IDENTIFIER.fullmatch(value):
                    before = awaited.get(value, (0, False))
                    awaited[value] = max(before[0], weight), before[1] or strong
            if chained:
                if spans:
                    score(spans)
                continue
        if spans:
            score(spans)
            holds.update(dict.fromkeys(names, spans))
            if phrase and strong:
                phrases.add(spans)
        names, weight, strong = [], 0, False
    found = {
        span
        for spans, weight in scores.items()
        if weight and weight + literal_weight("".join(text[a:b] for a, b in spans), spans in phrases) >= THRESHOLD
        for span in spans
    }
    return [(a, "literal", b) for a, b in sorted(found) if a < b]


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2])))


def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        text = text or ""
        base = base_spans(text)
        kinds = Counter(kind for _, kind, _ in base)
        rows.append((kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + literal_spans(text))))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with one more column, ``secrets``: the number of spans of
    each fixed pattern, a digest of these spans, and all spans as
    ``kind:start:end``, in code points, comma-joined in order of start.

    NULL and empty texts have no spans.  A column that is already called
    ``secrets`` is replaced.
    """
    scan = F.pandas_udf(_scan, "struct<n_assign:long,n_access:long,n_hex:long,base_sha256:string,spans:string>")
    return documents.withColumn("secrets", scan(text))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document: counts by pattern, digest and spans."""
    return find_secrets(corpus_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets.*")


def _redact(texts: pd.Series) -> pd.Series:
    def clean(text: str | None) -> str | None:
        end, parts = 0, []
        for start, _, stop in sorted(base_spans(text or "") + literal_spans(text or "")):
            if stop > end:
                parts += [text[end : max(start, end)], "[SECRET]"] if start >= end else []
                end = stop
        return text if not parts else "".join(parts) + text[end:]

    return texts.map(clean, na_action="ignore")


def redact_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """``documents`` with every secret in their texts replaced by ``[SECRET]``.

    Overlapping spans are replaced once; texts without secrets, NULL ones
    included, stay as they are.
    """
    redact = F.pandas_udf(_redact, "string")
    return documents.withColumn("text", redact("text"))
