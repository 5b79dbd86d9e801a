"""fieldseal: column-level encryption of large tables on Spark.

Sensitive columns are sealed cell by cell with AES-GCM, either under one
supplied key or as envelope cells that carry their own wrapped data key
(``base64(wrapped key) '::' base64(nonce | ciphertext | tag)``).  Everything
is expressed with Spark's DataFrame and SQL built-ins, so encryption and
decryption run inside whole-stage code generation on the executors; the only
Python evaluated per row is PBKDF2 key derivation.

Sub-packages:

* ``functions`` - column expressions: base64 checks, cell parsing, statuses.
* ``operators`` - DataFrame-to-DataFrame operators: seal, unseal, key rings,
  supplied-key encryption, table comparison, audits.
* ``sources``   - CSV files, raw upload bodies and declared warehouse tables.
* ``streaming`` - Structured Streaming sealing and decryption.
* ``plans``     - end-to-end jobs over a folder of tables.
"""

from fieldseal.operators.columns import decrypt_columns, encrypt_columns
from fieldseal.operators.envelope import inspect_cells, seal, unseal
from fieldseal.operators.keyring import (
    KeyRing,
    generate_group_keyring,
    generate_keyring,
    resolve_keyring,
)

__all__ = [
    "KeyRing",
    "decrypt_columns",
    "encrypt_columns",
    "generate_group_keyring",
    "generate_keyring",
    "inspect_cells",
    "resolve_keyring",
    "seal",
    "unseal",
]
