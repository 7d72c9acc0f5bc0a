"""Codebook encoding of answer text into the numeric survey record.

Each answer column becomes one JVM-side expression compiled from the codebook:
a CASE chain (or a literal map for long lists) for category columns and a
validated decimal parse for number columns. A whole record is one ``select``,
so encoding is a narrow projection that pipelines with the scan.

Rules, per column c with codebook coding k:

* category: the code of the raw_value equal to the text (exact: case, spaces
  and Unicode form count), else the fallback code;
* number: the decimal value of good decimal text (see ``functions.numbers``);
* null text gives a null code and is never an error;
* a row is an error when a number is bad or a category answer falls back to a
  null fallback code. The first failing field in field order names the error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.functions.numbers import is_bad_number, parse_decimal
from cardiolens.sources.codebook import Codebook, ColumnCoding

# Above this many answers a column is looked up in a literal map instead of a CASE chain.
_CASE_LIMIT = 64


def _lit_code(code: float | None) -> Column:
    return F.lit(code).cast("double")


def _match(coding: ColumnCoding, c: Column) -> tuple[Column, Column]:
    """(matched, code) for a category column: whether the text is a listed answer, and its code."""
    if not coding.mapping:
        return F.lit(False), _lit_code(None)
    if len(coding.mapping) <= _CASE_LIMIT:
        matched = c.isin(*coding.mapping.keys())
        code = None
        for raw, value in coding.mapping.items():
            code = (F.when(c == F.lit(raw), _lit_code(value)) if code is None
                    else code.when(c == F.lit(raw), _lit_code(value)))
        return matched, code
    keys = list(coding.mapping.keys())
    table = F.create_map(*[x for k in keys for x in (F.lit(k), _lit_code(coding.mapping[k]))])
    return F.array_contains(F.array(*[F.lit(k) for k in keys]), c), F.try_element_at(table, c)


def code_of(coding: ColumnCoding, c: Column) -> Column:
    """The code of answer text c under one column's coding (null when null, bad or an error)."""
    if coding.is_number:
        return parse_decimal(c)
    matched, code = _match(coding, c)
    return F.when(c.isNull(), _lit_code(None)).when(matched, code).otherwise(_lit_code(coding.fallback))


def error_of(coding: ColumnCoding, c: Column) -> Column:
    """True when answer text c makes its row an error; false for null text."""
    if coding.is_number:
        return F.coalesce(is_bad_number(c), F.lit(False))
    if coding.fallback is not None:
        return F.lit(False)
    matched, _ = _match(coding, c)
    return c.isNotNull() & ~matched


def reason_of(coding: ColumnCoding) -> str:
    return "bad_number" if coding.is_number else "unknown_category"


def encode_columns(
    df: DataFrame,
    codebook: Codebook,
    columns: Iterable[str],
    keep: Iterable[str] = (),
) -> DataFrame:
    """Replace the named answer columns by their codes; other kept columns pass through."""
    keep = list(keep)
    out = [F.col(k) for k in keep]
    for name in columns:
        out.append(code_of(codebook.by_name(name), F.col(name)).alias(name))
    return df.select(*out)


def with_codes_and_errors(
    df: DataFrame,
    codebook: Codebook,
    fields: dict[str, Column] | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Encode every codebook column and attach the first error of each row.

    ``fields`` maps codebook column names to the text Columns to encode (by
    default the columns of the same names). The result holds ``keep``, the codes
    under the codebook names, and ``error_reason``, ``error_column`` and
    ``error_value`` (all null for an error-free row).
    """
    if fields is None:
        fields = {c.name: F.col(c.name) for c in codebook.columns}
    codings = [codebook.by_name(n) for n in fields]
    errors = [(k, error_of(k, fields[k.name])) for k in codings]
    reason = F.coalesce(*[F.when(e, F.lit(reason_of(k))) for k, e in errors])
    column = F.coalesce(*[F.when(e, F.lit(k.name)) for k, e in errors])
    value = F.coalesce(*[F.when(e, fields[k.name]) for k, e in errors])
    return df.select(
        *[F.col(k) for k in keep],
        *[code_of(k, fields[k.name]).alias(k.name) for k in codings],
        reason.alias("error_reason"),
        column.alias("error_column"),
        value.alias("error_value"),
    )
