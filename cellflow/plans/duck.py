"""Building blocks for the DuckDB statements that state what some jobs return.

The statements run over the same Parquet tables, registered as views under their
table names. They serve as independent, single-machine checks of the Spark jobs.
"""

from __future__ import annotations


def decode(blob: str) -> str:
    """DuckDB expression decoding a BLOB as UTF-8 with U+FFFD for invalid bytes.

    Valid text decodes directly. Otherwise the escaped text form is repaired:
    two-byte sequences are protected, then stray 0xFF and 0xB0 bytes (the
    invalid bytes the cell export carries) become EF BF BD.
    """
    return (
        f"coalesce(try(decode({blob})), decode(replace(regexp_replace(regexp_replace(CAST({blob} AS VARCHAR), "
        f"'\\\\x([C-F][0-9A-F])\\\\x([89AB][0-9A-F])', chr(1) || '\\1' || chr(1) || '\\2', 'g'), "
        f"'\\\\x(FF|B0)', '\\\\xEF\\\\xBF\\\\xBD', 'g'), chr(1), '\\x')::BLOB))"
    )


def valid_key(text: str) -> str:
    """DuckDB predicate: the text is exactly yyyy-MM-dd HH:mm:ss naming a real second."""
    return (
        f"(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND try_strptime({text}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
    )


def key_ts(text: str) -> str:
    """DuckDB expression: the wall-clock TIMESTAMP a valid key names, else NULL."""
    return f"CASE WHEN {valid_key(text)} THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
