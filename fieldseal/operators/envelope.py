"""Envelope encryption of columns.

``seal`` replaces each chosen column with cells ``base64(wrapped key) '::'
base64(nonce | ciphertext | tag)``; NULL stays NULL, so NULL-ness and length are
the only things a cell reveals.  ``unseal`` opens every cell with the data key
its own header unwraps to, so tables made of separately sealed batches decrypt
correctly.  Both are single projections of built-in expressions: the data is
never shuffled, and key bytes reach the plan only as data (a scalar subquery or
a broadcast ring), never as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldseal.functions import status as S
from fieldseal.functions.cells import ParsedCell, cell_parts, envelope, nonce_hex
from fieldseal.functions.codec import (
    OVERHEAD_BYTES,
    from_base64,
    gcm_encrypt,
    gcm_encrypt_bound,
    gcm_try_decrypt,
    gcm_try_decrypt_bound,
    is_padded_base64,
    strip_line_breaks,
    to_base64,
)
from fieldseal.operators.keyring import KeyRing, resolve_keyring
from fieldseal.operators.lookup import BROADCAST_ROWS, lookup_join, pinned
from fieldseal.operators.targets import from_plaintext, quoted, resolve_targets, to_plaintext

ON_ERROR = ("raise", "null", "message")


def binding(row_id: Column, column_name: str) -> Column:
    """Associated data tying a cell to its row and column."""
    return F.encode(F.concat(row_id.cast("string"), F.lit("\u001f" + column_name)), "UTF-8")


def _sealed(plain: Column, key: Column, header: Column, aad: Column | None) -> Column:
    body = gcm_encrypt(plain, key) if aad is None else gcm_encrypt_bound(plain, key, aad)
    return envelope(header, to_base64(body))


def seal(
    df: DataFrame,
    columns: Sequence[str | int],
    ring: KeyRing,
    bind_to: str | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Replace ``columns`` in place with envelope cells under ``ring``'s keys.

    Non-string atomic columns are sealed as their text form (see
    :mod:`fieldseal.operators.targets`).  With ``bind_to`` the cell also
    authenticates that column's value and the target column name, so a cell
    copied to another row or column no longer opens.
    """
    targets = resolve_targets(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aad = (lambda c: binding(quoted(bind_to), c)) if bind_to else (lambda c: None)
    if not ring.group_cols:
        missing = [c for c in targets if c not in ring.headers]
        if missing:
            raise ValueError(f"the key ring has no key for {missing}")
        exprs = {}
        for c in targets:
            key = ring.frame.filter(F.col("column_name") == F.lit(c)).select("data_key").scalar()
            plain = to_plaintext(quoted(c), types[c])
            exprs[c] = _sealed(plain, key, F.lit(ring.headers[c]), aad(c))
        return df.withColumns(exprs)
    # One key per group and column: pivot the ring to a row per group, then join.
    g = list(ring.group_cols)
    tags = {c: f"__fs_r{i}" for i, c in enumerate(targets)}
    aggs = []
    for c in targets:
        is_c = F.col("column_name") == F.lit(c)
        aggs += [
            F.first(F.when(is_c, F.col("data_key")), ignorenulls=True).alias(tags[c] + "_k"),
            F.first(F.when(is_c, F.col("wrapped_key")), ignorenulls=True).alias(tags[c] + "_h"),
        ]
    keys = ring.frame.groupBy(*[quoted(x) for x in g]).agg(*aggs)
    keys = keys.select(*[quoted(x).alias(f"__fs_g{i}") for i, x in enumerate(g)], *[tags[c] + s for c in targets for s in ("_k", "_h")])
    joined = lookup_join(df, keys, g, [f"__fs_g{i}" for i in range(len(g))], broadcast_rows=broadcast_rows)
    exprs = {
        c: _sealed(to_plaintext(quoted(c), types[c]), F.col(tags[c] + "_k"), F.col(tags[c] + "_h"), aad(c))
        for c in targets
    }
    return joined.withColumns(exprs).select(*[quoted(c) for c in df.columns])


def attach_data_keys(
    df: DataFrame,
    parsed: Sequence[ParsedCell],
    ring: DataFrame,
    broadcast_rows: int = BROADCAST_ROWS,
) -> tuple[DataFrame, list[str]]:
    """Join each parsed column's header to the openable keys of ``ring``.

    Returns the joined frame and the hidden data-key column per parsed column;
    the opening master key's id sits beside it in ``<data-key column>_id``.
    """
    if "key_id" not in ring.columns:
        ring = ring.withColumn("key_id", F.lit(None).cast("string"))
    # The ring is materialised before rows without a key are dropped: a filter on
    # the unwrapped key would otherwise be pushed below the de-duplication of
    # headers and unwrap once per cell instead of once per distinct key.
    materialised, rows = pinned(ring.select("wrapped_key", "data_key", "key_id"))
    openable = materialised.filter(F.col("data_key").isNotNull())
    out, key_cols = df, []
    for i, p in enumerate(parsed):
        rk, dk, kid = f"__fs_k{i}_w", f"__fs_k{i}_d", f"__fs_k{i}_d_id"
        side = openable.select(F.col("wrapped_key").alias(rk), F.col("data_key").alias(dk), F.col("key_id").alias(kid))
        # Only well-formed headers can match; others keep a NULL key without a join partner.
        out = out.withColumn(p.header + "_j", F.when(F.col(p.header_ok), F.col(p.header)))
        out = lookup_join(out, side, [p.header + "_j"], [rk], rows=rows, broadcast_rows=broadcast_rows)
        out = out.drop(rk, p.header + "_j")
        key_cols.append(dk)
    return out, key_cols


def unseal(
    df: DataFrame,
    columns: Sequence[str | int],
    master_keys: DataFrame | None = None,
    ring: DataFrame | None = None,
    on_error: str = "null",
    status_names: Mapping[str, str] | None = None,
    types: Mapping[str, T.DataType | str] | None = None,
    bind_to: str | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    key_id_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decrypt ``columns`` in place, each cell with the key its header names.

    ``ring`` (``wrapped_key, data_key``) defaults to :func:`resolve_keyring`
    over ``master_keys``.  ``on_error`` decides what a cell that cannot be opened
    becomes: ``'null'``, its failure ``'message'``, or ``'raise'`` to fail the
    job.  ``status_names`` adds a status column per target; ``types`` restores
    the original type of columns sealed from non-string values;
    ``key_id_names`` adds the id of the master key that opened each header.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    targets = resolve_targets(df, columns)
    if ring is None:
        if master_keys is None:
            raise ValueError("either master_keys or a resolved ring is required")
        ring = resolve_keyring(df, targets, master_keys)
    original = df.columns
    parsed = [ParsedCell.names(c, str(i)) for i, c in enumerate(targets)]
    staged = df
    for p in parsed:
        staged = p.added_to(staged)
    staged, key_cols = attach_data_keys(staged, parsed, ring, broadcast_rows)
    # Plaintext and status are columns of their own, since the results refer to
    # them several times and each mention would decrypt the cell again.
    opened: dict[str, Column] = {}
    checked: dict[str, Column] = {}
    for p, dk in zip(parsed, key_cols):
        payload, key = F.col(p.payload), F.col(dk)
        if bind_to:
            opened[dk + "_p"] = gcm_try_decrypt_bound(payload, key, binding(quoted(bind_to), p.source))
        else:
            opened[dk + "_p"] = gcm_try_decrypt(payload, key)
        checked[dk + "_s"] = S.status_expr(quoted(p.source), F.col(p.two_parts), F.col(p.header_ok), key, payload, F.col(dk + "_p"))
    staged = staged.withColumns(opened).withColumns(checked)
    exprs: dict[str, Column] = {}
    statuses: dict[str, Column] = {}
    for p, dk in zip(parsed, key_cols):
        c, plain, status = p.source, F.col(dk + "_p"), F.col(dk + "_s")
        value = from_plaintext(plain, (types or {}).get(c))
        if on_error == "null":
            out = F.when(status == S.OK, value)
        elif on_error == "message":
            out = S.message_expr(status, value)
        else:
            out = F.when(status == S.OK, value).when(status == S.NULL, F.lit(None)).otherwise(
                F.raise_error(F.concat(F.lit(f"a cell of column {c} cannot be decrypted: "), status))
            )
        exprs[c] = out
        if status_names and c in status_names:
            statuses[status_names[c]] = status
        if key_id_names and c in key_id_names:
            statuses[key_id_names[c]] = F.col(dk + "_id")
    result = staged.withColumns({**exprs, **statuses})
    return result.select(*[quoted(c) for c in original], *[quoted(s) for s in statuses])


def inspect_cells(df: DataFrame, columns: Sequence[str | int], prefixes: Mapping[str, str] | None = None) -> DataFrame:
    """Split envelope cells into their parts without any key.

    For each column ``c`` (output prefix ``prefixes.get(c, c)``) adds
    ``{p}_well_formed``, ``{p}_key_bytes`` (decoded header length when the cell
    has two parts and the header is valid base64), ``{p}_body_bytes`` (payload
    bytes minus 28, the plaintext length) and ``{p}_nonce_hex``.
    """
    targets = resolve_targets(df, columns)
    exprs: dict[str, Column] = {}
    for c in targets:
        p = (prefixes or {}).get(c, c)
        parsed = ParsedCell.names(c, "x")
        parts = parsed.columns()
        header = parts[parsed.header]
        key_bytes = F.when(parts[parsed.header_ok], F.octet_length(F.unbase64(header)))
        payload = parts[parsed.payload]
        full = F.octet_length(payload) >= OVERHEAD_BYTES
        well = F.coalesce(parts[parsed.header_ok] & payload.isNotNull() & full, F.lit(False))
        exprs[f"{p}_well_formed"] = well
        exprs[f"{p}_key_bytes"] = key_bytes.cast("int")
        exprs[f"{p}_body_bytes"] = F.when(well, F.octet_length(payload) - OVERHEAD_BYTES).cast("int")
        exprs[f"{p}_nonce_hex"] = F.when(well, nonce_hex(payload))
    return df.withColumns(exprs)


def rewrap_headers(
    df: DataFrame,
    columns: Sequence[str | int],
    master_keys: DataFrame,
    target_key: Column,
    ring: DataFrame | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Re-wrap each openable cell's data key under ``target_key``, payload untouched.

    Each distinct old header maps to exactly one new header (the ring is
    materialised before use).  Returns the rewritten frame and the header map
    ``(wrapped_key, new_wrapped_key)``.  Cells that cannot be opened are kept.
    """
    from fieldseal.session import reliable_checkpoint

    targets = resolve_targets(df, columns)
    if ring is None:
        ring = resolve_keyring(df, targets, master_keys)
    # Only wrapped keys are stored.  They are filtered afterwards, so that the
    # filter is not pushed below the de-duplication of headers (see attach_data_keys).
    rewrapped = ring.select("wrapped_key", to_base64(gcm_encrypt(F.col("data_key"), target_key)).alias("new_wrapped_key"))
    mapping, rows = pinned(reliable_checkpoint(rewrapped).filter(F.col("new_wrapped_key").isNotNull()))
    out = df
    for i, c in enumerate(targets):
        parsed = ParsedCell.names(c, f"w{i}")
        parts = parsed.columns()
        hdr = f"__fs_w{i}_h"
        out = out.withColumn(hdr, F.when(parts[parsed.header_ok], parts[parsed.header]))
        side = mapping.select(F.col("wrapped_key").alias(hdr + "_o"), F.col("new_wrapped_key").alias(hdr + "_n"))
        out = lookup_join(out, side, [hdr], [hdr + "_o"], rows=rows, broadcast_rows=broadcast_rows)
        rest = F.get(cell_parts(quoted(c)), 1)
        out = out.withColumn(
            c, F.when(F.col(hdr + "_n").isNotNull(), envelope(F.col(hdr + "_n"), rest)).otherwise(quoted(c))
        ).drop(hdr, hdr + "_o", hdr + "_n")
    return out.select(*[quoted(c) for c in df.columns]), mapping


__all__ = [
    "attach_data_keys",
    "binding",
    "from_base64",
    "inspect_cells",
    "is_padded_base64",
    "rewrap_headers",
    "seal",
    "strip_line_breaks",
    "unseal",
]
