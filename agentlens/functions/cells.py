"""Column expressions that turn raw export cells into typed values.

Each rule is written once as a Spark SQL expression (the ``*_sql`` builders,
which take and return SQL text) and exposed as a ``Column`` through
``F.expr``. Building one SQL expression per column keeps plan construction
cheap on the driver, and every rule evaluates inside whole-stage codegen;
nothing runs in Python per row.

Arguments named ``e`` are SQL expressions; a plain column name is one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width digits and their ASCII counterparts.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Unicode white space, all that ``(?U)\s`` matches.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A plain decimal number: sign, digits, optional fraction, optional exponent.
NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_WHOLE_NUMBER = rf"^{NUMBER}$"

# Cells as most exports write them. They are read as they stand, without the search for white space and full-width digits.
_PLAIN_NUMBER = rf"^{NUMBER}\z"
_PLAIN_ID = r"^[0-9]{1,18}\z"
_PLAIN_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# yyyy-MM-dd, yyyy/MM/dd or yyyyMMdd, optionally followed by a time of day.
_DATE_CELL = r"(?U)^(\d{4})([-/]?)(\d{2})\2(\d{2})(?:\s+\d{2}:\d{2}:\d{2})?$"

# The id tails of a name: one in ASCII brackets, before it one in full-width brackets, or either alone.
_NAME_TAILS = r"(?U)(?:（[0-9]+）\s*)?\([0-9]+\)$|（[0-9]+）$"


# SQL text helpers ---------------------------------------------------------------


def lit(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rx(pattern: str) -> str:
    """A raw SQL string literal for a regular expression."""
    if "'" in pattern:
        raise ValueError("patterns must not contain single quotes")
    return f"r'{pattern}'"


def col(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def fold_digits_sql(e: str) -> str:
    wide = f"octet_length({e}) != char_length({e}) AND {e} RLIKE '[０-９]'"  # few have any, and translating a text costs far more
    return f"CASE WHEN {wide} THEN translate({e}, '{FULL_WIDTH_DIGITS}', '{ASCII_DIGITS}') ELSE {e} END"


def utrim_sql(e: str) -> str:
    return f"trim(BOTH '{WHITE_SPACE}' FROM {e})"


def blank_to_null_sql(e: str) -> str:
    return f"nullif({utrim_sql(e)}, '')"


def parse_date_sql(e: str) -> str:
    s = utrim_sql(fold_digits_sql(e))
    return (
        f"CASE WHEN {e} RLIKE {rx(_PLAIN_DATE)} THEN try_cast({e} AS DATE) WHEN {s} RLIKE {rx(_DATE_CELL)} "
        f"THEN try_cast(regexp_replace({s}, {rx(_DATE_CELL)}, '$1-$3-$4') AS DATE) END"
    )


def parse_iso_date_sql(e: str) -> str:
    s = f"regexp_replace({e}, {rx('[-_/]')}, '')"
    return f"CASE WHEN {s} RLIKE {rx(r'^\d{8}$')} THEN try_to_date({s}, 'yyyyMMdd') END"


def parse_number_sql(e: str) -> str:
    s = utrim_sql(e)
    return (
        f"CASE WHEN {e} RLIKE {rx(_PLAIN_NUMBER)} THEN CAST({e} AS DOUBLE) "
        f"WHEN {s} RLIKE {rx(_WHOLE_NUMBER)} THEN CAST({s} AS DOUBLE) END"
    )


def amount_sql(e: str) -> str:
    return f"coalesce({parse_number_sql(e)}, CAST(0 AS DOUBLE))"


def count_sql(e: str) -> str:
    return f"coalesce(try_cast({parse_number_sql(e)} AS BIGINT), CAST(0 AS BIGINT))"


def id_cell_sql(e: str) -> str:
    digits = f"regexp_extract({utrim_sql(fold_digits_sql(e))}, {rx(r'^(\d+)(?:\.0)?$')}, 1)"
    return f"CASE WHEN {e} RLIKE {rx(_PLAIN_ID)} THEN CAST({e} AS BIGINT) ELSE try_cast({digits} AS BIGINT) END"


def ltv_cell_sql(e: str) -> str:
    s = utrim_sql(e)
    before = f"regexp_extract({s}, {rx('^(' + NUMBER + r')\(')}, 1)"
    return (
        f"CASE WHEN contains({s}, '(') AND {before} != '' THEN CAST({before} AS DOUBLE) "
        f"WHEN {s} RLIKE {rx(_WHOLE_NUMBER)} THEN CAST({s} AS DOUBLE) ELSE CAST(0 AS DOUBLE) END"
    )


def retention_cell_sql(e: str) -> str:
    s = utrim_sql(e)
    in_brackets = f"regexp_extract({s}, {rx(r'\((' + NUMBER + r')%\)')}, 1)"
    trailing = f"regexp_extract({s}, {rx('(' + NUMBER + ')%$')}, 1)"
    bare = f"CASE WHEN {s} RLIKE {rx(_WHOLE_NUMBER)} THEN CAST({s} AS DOUBLE) END"
    return (
        f"CASE WHEN contains({s}, '%)') AND {in_brackets} != '' THEN CAST({in_brackets} AS DOUBLE) "
        f"WHEN endswith({s}, '%') AND {trailing} != '' THEN CAST({trailing} AS DOUBLE) "
        f"WHEN {bare} <= 1 THEN {bare} * 100.0 "
        f"WHEN {bare} IS NOT NULL THEN {bare} ELSE CAST(0 AS DOUBLE) END"
    )


def ratio_sql(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) > 0 THEN try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) ELSE CAST(0 AS DOUBLE) END"


def round2_sql(e: str) -> str:
    return f"rint(({e}) * 100.0) / 100.0"


def header_names_sql(e: str) -> str:
    return f"transform(split({e}, ','), x -> {utrim_sql('x')})"


def resolve_alias_sql(names: str, aliases: tuple[str, ...]) -> str:
    exact = [f"CASE WHEN array_contains({names}, {lit(a)}) THEN {lit(a)} END" for a in aliases]
    loose = [f"get(filter({names}, x -> lower(x) = {lit(a.lower())}), 0)" for a in aliases]
    return f"coalesce({', '.join(exact + loose)})"


def contains_any_sql(e: str, needles: tuple[str, ...]) -> str:
    tests = " OR ".join(f"instr({e}, {lit(n)}) > 0" for n in needles)
    return f"coalesce(({tests}), false)"


def name_tail_id_sql(e: str) -> str:
    s = utrim_sql(fold_digits_sql(e))
    ascii_tail = f"regexp_extract({s}, {rx(r'\((\d+)\)$')}, 1)"
    wide_tail = f"regexp_extract({s}, {rx(r'（(\d+)）$')}, 1)"
    return f"coalesce(try_cast({ascii_tail} AS BIGINT), try_cast({wide_tail} AS BIGINT))"


def clean_name_sql(e: str) -> str:
    return utrim_sql(f"regexp_replace({utrim_sql(fold_digits_sql(e))}, {rx(_NAME_TAILS)}, '')")


def stable_id_sql(e: str) -> str:
    return f"CASE WHEN ({e}) != '' THEN CAST(conv(substring(md5({e}), 1, 8), 16, 10) AS BIGINT) END"


def channel_tokens_sql(e: str) -> str:
    s = utrim_sql(fold_digits_sql(e))
    s = f"regexp_replace({s}, {rx(r'(?U)[-\s]+')}, '_')"
    s = f"regexp_replace({s}, {rx('_+')}, '_')"
    s = f"regexp_replace({s}, {rx('^_|_$')}, '')"
    return f"split({s}, '_')"


def token_sql(tokens: str, i: int) -> str:
    return f"coalesce(get({tokens}, {i}), '')"


def decode_sql(code: str, table: dict[str, str]) -> str:
    pairs = ", ".join(f"{lit(k)}, {lit(v)}" for k, v in table.items())
    return f"coalesce(try_element_at(map({pairs}), {code}), {code})"


# Column wrappers ------------------------------------------------------------------


def fold_digits(e: str) -> Column:
    """Replace full-width digits by ASCII digits."""
    return F.expr(fold_digits_sql(e))


def utrim(e: str) -> Column:
    """Trim Unicode white space (the ideographic space included) from both ends."""
    return F.expr(utrim_sql(e))


def blank_to_null(e: str) -> Column:
    """Trimmed text, or null when the cell is null or blank."""
    return F.expr(blank_to_null_sql(e))


def parse_date(e: str) -> Column:
    """A raw date cell as a calendar date, or null.

    Full-width digits are folded and white space trimmed. Accepted layouts are
    yyyy-MM-dd, yyyy/MM/dd and yyyyMMdd with an optional time of day, which is
    dropped. Impossible dates, blanks and summary markers give null.
    """
    return F.expr(parse_date_sql(e))


def parse_iso_date(e: str) -> Column:
    """A yyyy-MM-dd, yyyy_MM_dd or yyyyMMdd string as a date, or null when it is not a real day."""
    return F.expr(parse_iso_date_sql(e))


def parse_number(e: str) -> Column:
    """A plain decimal cell as a double; null when the cell is not such a number."""
    return F.expr(parse_number_sql(e))


def amount(e: str) -> Column:
    """A money cell as a double; bad, blank and null cells give 0."""
    return F.expr(amount_sql(e))


def count(e: str) -> Column:
    """A count cell as a whole number; bad, blank and null cells give 0."""
    return F.expr(count_sql(e))


def id_cell(e: str) -> Column:
    """An id cell (full-width digits folded, optional ``.0``) as a long, else null."""
    return F.expr(id_cell_sql(e))


def ltv_cell(e: str) -> Column:
    """A first-pay LTV cell: the number directly before ``(``, else a bare number, else 0."""
    return F.expr(ltv_cell_sql(e))


def retention_cell(e: str) -> Column:
    """A retention cell as a percentage.

    ``(x%)`` with ASCII brackets gives x; else a trailing ``x%`` gives x; else a
    bare number v gives v*100 when v <= 1 and v otherwise; anything else 0.
    """
    return F.expr(retention_cell_sql(e))


def ratio(a: str, b: str) -> Column:
    """a / b when b > 0, else 0."""
    return F.expr(ratio_sql(a, b))


def round2(e: str) -> Column:
    """Round half to even to two decimal places (on the double times 100)."""
    return F.expr(round2_sql(e))


def header_names(e: str) -> Column:
    """The trimmed column names of a comma-separated header line."""
    return F.expr(header_names_sql(e))


def resolve_alias(names: str, aliases: tuple[str, ...]) -> Column:
    """The header name that holds a field: first exact alias match, else first case-insensitive one."""
    return F.expr(resolve_alias_sql(names, aliases))


def contains_any(e: str, needles: tuple[str, ...]) -> Column:
    """True when the text contains any of the substrings (case-sensitive); false for null."""
    return F.expr(contains_any_sql(e, needles))


def name_tail_id(e: str) -> Column:
    """The agent id carried in a name's final ``(123)`` or ``（123）``, else null."""
    return F.expr(name_tail_id_sql(e))


def clean_name(e: str) -> Column:
    """A name without one final ASCII id tail and then one final full-width id tail."""
    return F.expr(clean_name_sql(e))


def stable_id(e: str) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 name as an unsigned integer; null for ''."""
    return F.expr(stable_id_sql(e))


def channel_tokens(e: str) -> Column:
    """The ``_``-separated tokens of a clean channel name, runs of ``-`` and spaces as ``_``."""
    return F.expr(channel_tokens_sql(e))


def token(tokens: str, i: int) -> Column:
    """Token i of a token array expression, or '' when missing."""
    return F.expr(token_sql(tokens, i))


def decode(code: str, table: dict[str, str]) -> Column:
    """Decode a code through a fixed table; unknown codes pass through."""
    return F.expr(decode_sql(code, table))
