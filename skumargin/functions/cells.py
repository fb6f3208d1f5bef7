"""Tolerant readers for spreadsheet cells, as native Spark SQL expressions.

Every sheet cell arrives as text. These helpers turn a text column into a
clean value without Python UDFs, so they stay inside whole-stage codegen:

* ``text``        trims Unicode white space; blank becomes null.
* ``sku_key``     ``text`` in upper case: the join key of every table.
* ``number``      a plain decimal number, else a default (NaN, inf, ``1,234``,
                  ``£12.99``, ``#N/A`` all give the default).
* ``exact_or_zero``  the same number as an exact decimal, for sums.
* ``parse_date``  the six day/month orders the sheets use, then an ISO date
                  before the first space; anything else is null.
* ``listing_sku`` maps a marketplace listing number to the SKU it names.
* ``week_number``, ``price_label``: the weekly labels of the price sheet.
* ``preferred_image``, ``image_urls``: listing image links.

Each rule is written once as SQL text (the ``*_sql`` functions, which take
and return SQL expressions) and exposed as a Column through one ``F.expr``,
so building a wide projection costs one call per column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skumargin.constants import LARGEST_SUMMAND, SUM_DECIMAL, WHITESPACE_CHARS


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    out = []
    for ch in value:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ch == " " or (ch.isprintable() and not ch.isspace()):
            out.append(ch)
        else:
            out.append("\\u{:04x}".format(ord(ch)))
    return "'" + "".join(out) + "'"


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


_WS = sql_string(WHITESPACE_CHARS)


def text_sql(x: str) -> str:
    return "nullif(btrim({}, {}), '')".format(x, _WS)


def column_text_sql(name: str) -> str:
    """``text_sql`` of a column. A cell that starts and ends with a visible ASCII
    character needs no trimming, which is slow."""
    x = ident(name)
    return "CASE WHEN left({x}, 1) BETWEEN '!' AND '~' AND right({x}, 1) BETWEEN '!' AND '~' THEN {x} ELSE {t} END".format(x=x, t=text_sql(x))


def sku_key_sql(x: str) -> str:
    return "upper({})".format(text_sql(x))


def _apart_sql(rule: Callable[[str], str], x: str) -> str:
    """``rule`` applied to ``x`` by a lambda, for the few cells that need the whole rule.

    A lambda stays out of the generated code of the scan, which the JVM only
    compiles while it is small (8000 bytes a method).
    """
    return "get(transform(array({}), cell -> {}), 0)".format(x, rule("cell"))


# An optional sign, digits with a point before, among or after them, an
# optional exponent. Most number cells are plain amounts and need no more.
_NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN_AMOUNT = r"^-?[0-9]{1,20}(\.[0-9]{1,10})?$"


def _number_of_any_shape_sql(x: str) -> str:
    t = "btrim({}, {})".format(x, _WS)
    value = "CAST({} AS DOUBLE)".format(t)
    return "CASE WHEN {t} RLIKE {s} THEN CASE WHEN abs({v}) < double('Infinity') THEN {v} END END".format(t=t, s=sql_string(_NUMBER_SHAPE), v=value)


def exact_sql(number: str) -> str:
    """A double as an exact decimal, 0 when null. One beyond the decimal's range
    counts as the largest amount, so that a pasted tracking number stops no
    report and stays visible in it."""
    return "CAST(greatest(least(coalesce({}, 0D), {m}D), -{m}D) AS {d})".format(number, m=LARGEST_SUMMAND, d=SUM_DECIMAL)


def number_sql(x: str) -> str:
    return "CASE WHEN {x} RLIKE {s} THEN CAST({x} AS DOUBLE) WHEN {x} <> '' THEN {other} END".format(
        x=x, s=sql_string(_PLAIN_AMOUNT), other=_apart_sql(_number_of_any_shape_sql, x)
    )


def exact_or_zero_sql(x: str) -> str:
    return "CASE WHEN {x} RLIKE {s} THEN CAST({x} AS {d}) WHEN {x} <> '' THEN {other} ELSE CAST(0 AS {d}) END".format(
        x=x, s=sql_string(_PLAIN_AMOUNT), d=SUM_DECIMAL, other=_apart_sql(lambda c: exact_sql(_number_of_any_shape_sql(c)), x)
    )


# Shapes a whole date cell may take.
_ISO = r"^\d{4}-\d{2}-\d{2}$"
_YEAR_FIRST = r"^\d{4}([-/])\d{1,2}\1\d{1,2}$"
_YEAR_LAST = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"


def parse_date_text_sql(t: str) -> str:
    """Date from already trimmed text ``t`` (see ``parse_date``)."""
    century = "CASE WHEN {t} RLIKE '/[0-9]{{4}}$' THEN '' WHEN {t} RLIKE '/(69|[7-9][0-9])$' THEN '19' ELSE '20' END".format(t=t)
    orders = ", ".join(
        "try_cast(concat({}, regexp_replace({}, {}, '{}')) AS DATE)".format(century, t, sql_string(_YEAR_LAST), order)
        for order in ("$3-$2-$1", "$3-$1-$2")  # day first, then month first
    )
    return (
        "(CASE WHEN {t} RLIKE {last} THEN coalesce({orders}) "
        "WHEN {t} RLIKE {first} THEN try_cast(replace({t}, '/', '-') AS DATE) "
        "WHEN {w} RLIKE {iso} THEN try_cast({w} AS DATE) END)"
    ).format(t=t, orders=orders, last=sql_string(_YEAR_LAST), first=sql_string(_YEAR_FIRST),
             w="substring_index({}, ' ', 1)".format(t), iso=sql_string(_ISO))


def parse_date_sql(x: str) -> str:
    return (
        "(CASE WHEN {x} RLIKE {iso} THEN try_cast(substring({x}, 1, 10) AS DATE) "
        "WHEN {x} RLIKE {slash} THEN coalesce(try_to_date({x}, 'd/M/yyyy'), try_to_date({x}, 'M/d/yyyy')) "
        "WHEN {x} <> '' THEN {other} END)"
    ).format(x=x, iso=sql_string(_ISO[:-1] + "( |$)"), slash=sql_string(r"^\d{1,2}/\d{1,2}/\d{4}$"),
             other=_apart_sql(lambda c: parse_date_text_sql(text_sql(c)), x))


def listing_sku_sql(x: str) -> str:
    t = "replace({}, '.', 'D')".format(text_sql(x))
    mapped = (
        "CASE WHEN instr({t}, '-UK') > 0 THEN substring({t}, 1, instr({t}, '-UK') + 2) "
        "WHEN instr({t}, '_') > 0 THEN concat(substring_index({t}, '_', 1), '-UK') "
        "ELSE concat({t}, '-UK') END"
    ).format(t=t)
    return sku_key_sql(mapped)


def week_number_sql(d: str) -> str:
    return "(floor((dayofyear({d}) - 1 + dayofweek(trunc({d}, 'year')) - 1) / 7) + 1)".format(d=d)


_DATE_FORMULA = r"(?i)Date\(\s*(\d{4})\s*,\s*(\d{1,2})\s*,\s*(\d{1,2})\s*\)"


def label_date_sql(t: str) -> str:
    """Date in a trimmed price sheet header text: ``Date(y,m,d)`` or a sheet date."""
    f = sql_string(_DATE_FORMULA)
    formula = "concat_ws('-', regexp_extract({t}, {f}, 1), regexp_extract({t}, {f}, 2), regexp_extract({t}, {f}, 3))".format(
        t=t, f=f
    )
    return "coalesce(CASE WHEN {t} RLIKE {f} THEN try_to_date({formula}, 'yyyy-M-d') END, {d})".format(
        t=t, f=f, formula=formula, d=parse_date_text_sql(t)
    )


def date_label_sql(d: str) -> str:
    return "concat(date_format({d}, 'd/M/yyyy'), ' (', CAST(CAST({w} AS INT) AS STRING), ')')".format(
        d=d, w=week_number_sql(d)
    )


# A link: ``http://`` or ``https://`` then characters other than comma and
# white space (Unicode white space, as the cells are trimmed).
URL_PATTERN = "https?://[^," + WHITESPACE_CHARS + "]+"


def first_url_sql(x: str) -> str:
    return "nullif(regexp_extract(coalesce({}, ''), {}, 0), '')".format(x, sql_string(URL_PATTERN))


def url_after_sql(x: str, marker: str) -> str:
    pattern = sql_string(marker + "=(" + URL_PATTERN + ")")
    return "nullif(regexp_extract(coalesce({}, ''), {}, 1), '')".format(x, pattern)


def preferred_image_sql(white_bg: str, pictures: str) -> str:
    return "coalesce({}, {}, {}, {})".format(
        first_url_sql(white_bg),
        url_after_sql(pictures, "ITEMIMAGEURL12"),
        url_after_sql(pictures, "ITEMIMAGEURL41"),
        first_url_sql(pictures),
    )


def all_urls_sql(x: str) -> str:
    return "regexp_extract_all(coalesce({}, ''), {}, 0)".format(x, sql_string(URL_PATTERN))


def image_urls_sql(white_bg: str, pictures: str) -> str:
    return "array_distinct(array_compact(concat(array({}), {}, {})))".format(
        preferred_image_sql(white_bg, pictures), all_urls_sql(white_bg), all_urls_sql(pictures)
    )


# Column forms. Arguments are column names.


def text(name: str) -> Column:
    """Trim leading and trailing white space (tab, no-break space, ...); blank -> null."""
    return F.expr(column_text_sql(name))


def sku_key(name: str) -> Column:
    """Normalised SKU: trimmed, upper case, null when blank."""
    return F.upper(F.expr(column_text_sql(name)))


def exact_or_zero(name: str) -> Column:
    """Exact decimal value of a measure cell, 0 when unreadable (for sums)."""
    return F.expr(exact_or_zero_sql(ident(name)))


def number(name: str, default: float | None = None) -> Column:
    """The cell as a double; ``default`` when it is not a plain number."""
    value = number_sql(ident(name))
    if default is not None:
        value = "coalesce({}, CAST({!r} AS DOUBLE))".format(value, float(default))
    return F.expr(value)


def parse_date(name: str) -> Column:
    """Sheet date: ``yyyy-m-d``, ``d/m/yyyy``, ``d/m/yy``, ``m/d/yyyy``, ``m/d/yy``,
    ``yyyy/m/d`` (first that fits the whole cell wins; ``yy`` 69-99 is 19yy), else
    the text before the first space as ``yyyy-mm-dd``, else null."""
    return F.expr(parse_date_sql(ident(name)))


def listing_sku(name: str) -> Column:
    """SKU named by a listing number such as ``kt00000145_r1`` or ``KT00000145-UK-V2``.

    Dots become ``D``; the text is cut after its first ``-UK``; failing that,
    the part before the first ``_`` gets ``-UK``; failing that, ``-UK`` is
    appended. The result is trimmed and upper-cased.
    """
    return F.expr(listing_sku_sql(ident(name)))


def sku_or_listing(sku_name: str, listing_name: str) -> Column:
    """The explicit SKU cell when filled, else the SKU its listing number names."""
    return F.expr("coalesce({}, {})".format(sku_key_sql(ident(sku_name)), listing_sku_sql(ident(listing_name))))


def week_number(name: str) -> Column:
    """Spreadsheet week of the year: weeks start on Sunday, week 1 holds 1 January."""
    return F.expr("CAST({} AS INT)".format(week_number_sql(ident(name))))


def price_label(name: str) -> Column:
    """Week label of a price sheet header cell: a date (``Date(y,m,d)`` text or a
    sheet date) becomes ``d/m/yyyy (w)``, unpadded, w the spreadsheet week; other
    text is kept as written; blank gives null."""
    t = text_sql(ident(name))
    d = label_date_sql(t)
    return F.expr("CASE WHEN {d} IS NOT NULL THEN {label} ELSE {t} END".format(d=d, label=date_label_sql(d), t=t))


def preferred_image(white_bg: str, pictures: str) -> Column:
    """Listing image to show: the white-background shot, else picture slot 12,
    else slot 41, else the first picture."""
    return F.expr(preferred_image_sql(ident(white_bg), ident(pictures)))


def image_urls(white_bg: str, pictures: str) -> Column:
    """Preferred image first, then every link of both cells in text order, each once."""
    return F.expr(image_urls_sql(ident(white_bg), ident(pictures)))
