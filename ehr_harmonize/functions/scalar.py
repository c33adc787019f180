"""Column expressions used by the pipelines. All are built-in Spark functions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_id(*parts: ColumnOrName, sep: str = "-") -> Column:
    """Join parts with ``sep`` into a record id such as ``eid-2-1``; NULL if any part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start)).cast("long")


def strip_question_prefix(question: ColumnOrName) -> Column:
    """Remove everything through the last ``for `` (line breaks included); unchanged if absent."""
    return F.regexp_replace(_col(question), r"(?s)^.*for ", "")


def strip_question_marks(text: ColumnOrName) -> Column:
    return F.translate(_col(text), "?", "")


def question_condition(question: ColumnOrName) -> Column:
    """The condition named by a survey question: text after the last ``for ``, without ``?``."""
    return strip_question_marks(strip_question_prefix(question))


def lower_term(text: ColumnOrName) -> Column:
    return F.lower(_col(text))


def contains_ci(text: ColumnOrName, word: str) -> Column:
    """True if ``text`` contains ``word`` in any case; a NULL text gives false."""
    return F.coalesce(F.lower(_col(text)).contains(word.lower()), F.lit(False))


def starts_with_any(code: ColumnOrName, prefixes: tuple[str, ...]) -> Column:
    """Case-sensitive prefix test; NULL codes give false."""
    c = _col(code)
    test = F.lit(False)
    for p in prefixes:
        test = test | c.startswith(p)
    return F.coalesce(test, F.lit(False))


def date_of(ts: ColumnOrName) -> Column:
    return F.to_date(_col(ts))


def time_of(ts: ColumnOrName) -> Column:
    """24-hour clock time as ``HH:mm:ss`` text, without fractions."""
    return F.date_format(_col(ts), "HH:mm:ss")


def parse_date(text: ColumnOrName) -> Column:
    """A date from ISO text or, as some tools write dates, from its days since 1970; else NULL."""
    iso = F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd")).cast("date")
    return F.coalesce(iso, F.date_from_unix_date(_col(text).try_cast("int")))


def null_of(data_type: DataType | str) -> Column:
    """A typed NULL, for target columns that have no source."""
    return F.lit(None).cast(data_type)
