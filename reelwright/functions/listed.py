"""Names in catalogue cells that hold records written like ``{'id': 18, 'name': 'Drama'}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text in single quotes, or in double quotes if it holds an apostrophe.
QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
PAIR = rf"{QUOTED}: *(?:{QUOTED}|[-+.\w]+)"
RECORD = rf"\{{(?:{PAIR}(?:, *{PAIR})*)?\}}"
NAME = rf"(?s)\A\{{(?:{PAIR}, *)*'name': *({QUOTED})"
# A backslash and what belongs to it, or text without one.
PIECE = r"(?s)\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\.|[^\\]+"


def unescaped(text: Column) -> Column:
    """``text`` with every backslash escape replaced by the character it stands for."""

    def plain(piece: Column) -> Column:
        code = F.substring(piece, 3, 8)
        by_code = piece.rlike(r"\A\\[xuU][0-9a-fA-F]")
        # Halves of a pair and numbers beyond the last character stand for none.
        valid = ~F.lpad(code, 8, "0").rlike(r"(?i)\A(0000d[89a-f]|00[2-9a-f]|001[1-9a-f]|0[1-9a-f]|[1-9a-f])")
        return (F.when(by_code & valid, F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"))
                .when(by_code, "�")
                .when(piece.startswith("\\"), F.translate(F.substring(piece, 2, 1), "abfnrtv0", "\a\b\f\n\r\t\v\0"))
                .otherwise(piece))

    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(F.regexp_extract_all(text, F.lit(PIECE), 0), plain), "")) \
        .otherwise(text)


def record_names(cell: Column, single: bool = False) -> Column:
    """The names in a list of records, or in one record if ``single``; NULL if the text is anything else."""
    records = F.regexp_extract_all(cell, F.lit(f"(?s){RECORD}"), 0)
    # Records are taken out one by one, so a list of any length needs no deep match.
    frame = F.regexp_replace(F.regexp_replace(F.trim(cell), f"(?s){RECORD}", "{}"), r"\{\}, *(?=\{)", "")
    quoted = F.filter(F.transform(records, lambda r: F.regexp_extract(r, NAME, 1)), lambda n: n != "")
    return F.when(frame.isin("{}") if single else frame.isin("[]", "[{}]"),
                  F.transform(quoted, lambda n: unescaped(F.substring(n, F.lit(2), F.length(n) - 2))))
