"""A SQL function ``decrypt_column(cell)`` for plain SQL text.

The function returns the plaintext of an envelope cell, NULL for NULL, or the
failure message of the first failing check (see
:mod:`fieldseal.functions.status`).  Its body is a SQL expression of built-ins,
so it runs inside whole-stage code generation with no Python.

Two ways to find data keys:

* ``register_decrypt_function`` takes a resolved key ring (one row per wrapped
  key).  The ring is that of the moment of registration; register again after
  loading new batches or withdrawing a master key.
* ``register_live_decrypt_function`` reads the key store by name at query
  time: its ring is a view, defined by SQL text, that unwraps the served
  table's distinct wrapped keys against the current store, so a key withdrawn
  from the store stops working in the very next query.

Either way the function looks its key up with a correlated subquery, which
Spark runs as a join: a small ring is broadcast, a large one is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldseal.functions.status import MESSAGES

_B64 = r"'^[A-Za-z0-9+/]*={0,2}\\z'"


def _padded(x: str) -> str:
    return f"(length({x}) % 4 = 0 AND {x} RLIKE {_B64})"


def _register_over_view(spark: SparkSession, ring_view: str, name: str) -> None:
    """Create ``name(cell)``, which looks the data key up in ``ring_view`` and
    hands both to ``name_with_key(cell, data_key)``, which opens the cell.

    The ring has one row per header.  The subquery must aggregate all the same,
    and does so by ``max_by``: Spark would merge a plain ``max`` with the ring's
    own de-duplication and unwrap a key for every cell.
    """
    parts = "split(cell, '::', -1)"
    payload_text = f"replace(replace({parts}[1], '\\r', ''), '\\n', '')"
    plain = f"try_aes_decrypt(unbase64({payload_text}), data_key, 'GCM')"
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_with_key(cell STRING, data_key BINARY) RETURNS STRING
    RETURN CASE
      WHEN cell IS NULL THEN NULL
      WHEN size({parts}) <> 2 THEN '{MESSAGES['bad_format']}'
      WHEN NOT {_padded(f"{parts}[0]")} THEN '{MESSAGES['bad_key_encoding']}'
      WHEN data_key IS NULL THEN '{MESSAGES['key_unavailable']}'
      WHEN NOT {_padded(payload_text)} THEN '{MESSAGES['bad_payload_encoding']}'
      WHEN {plain} IS NULL THEN '{MESSAGES['auth_failed']}'
      ELSE CAST({plain} AS STRING)
    END""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(cell STRING) RETURNS STRING
    NOT DETERMINISTIC READS SQL DATA
    RETURN {name}_with_key(cell, (SELECT max_by(data_key, wrapped_key) FROM {ring_view} WHERE wrapped_key = split(cell, '::', -1)[0]))""")


def register_decrypt_function(
    spark: SparkSession, ring: DataFrame, ring_view: str, name: str = "decrypt_column"
) -> None:
    """Register (or replace) ``name(cell STRING) RETURNS STRING`` over ``ring``
    (``wrapped_key string, data_key binary``; rows without a data key are
    ignored).  ``ring_view`` is the temporary view name the function reads."""
    ring.select("wrapped_key", "data_key").createOrReplaceTempView(ring_view)
    _register_over_view(spark, ring_view, name)


def register_live_decrypt_function(
    spark: SparkSession,
    table_view: str,
    columns: list[str],
    key_store_view: str,
    ring_view: str,
    name: str = "decrypt_column_live",
) -> None:
    """Register ``name(cell STRING) RETURNS STRING`` for the cells of
    ``table_view`` whose keys are unwrapped against ``key_store_view`` (``key_id,
    master_key``) at query time.

    The ring is a view defined by SQL text, so every query resolves the key
    store by name again: replacing or shrinking the store takes effect in the
    next query.  Each distinct wrapped key is unwrapped once per query.
    """
    cells = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW {ring_view} AS
        WITH cells AS (SELECT explode(array({cells})) AS cell FROM {table_view}),
        headers AS (
          SELECT DISTINCT split(cell, '::', -1)[0] AS wrapped_key FROM cells
          WHERE size(split(cell, '::', -1)) = 2
        ),
        store AS (SELECT array_sort(collect_list(struct(key_id, master_key))) AS keys FROM {key_store_view}),
        opened AS (
          SELECT wrapped_key,
                 filter(transform(keys, m -> try_aes_decrypt(unbase64(wrapped_key), m.master_key, 'GCM')),
                        k -> octet_length(k) = 32) AS found
          FROM headers CROSS JOIN store
          WHERE {_padded('wrapped_key')}
        )
        SELECT wrapped_key, try_element_at(found, 1) AS data_key FROM opened"""
    )
    _register_over_view(spark, ring_view, name)
