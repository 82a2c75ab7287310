"""DuckDB SQL equivalents of the column functions.

Each package's ``sql`` module is a reference implementation written for simplicity rather than scale. The tests
compare Spark job output with these queries; the jobs themselves never use them.
"""

from __future__ import annotations

from collections.abc import Iterable

WHITESPACE_PATTERN = r"[\s\x0B\x{85}\pZ]"
ACCENTED_CHARS = "àáảãạăằắẳẵặâầấẩẫậđèéẻẽẹêềếểễệìíỉĩịòóỏõọôồốổỗộơờớởỡợùúủũụưừứửữựỳýỷỹỵ"


def trimmed(column: str) -> str:
    return f"regexp_replace({column}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def blank(column: str) -> str:
    return f"(coalesce({trimmed(column)}, '') = '')"


def fold_case_and_accents(column: str) -> str:
    return f"translate(lower({column}), '{ACCENTED_CHARS}', replace(strip_accents('{ACCENTED_CHARS}'), 'đ', 'd'))"


def words(column: str) -> str:
    return f"regexp_split_to_array(lower({trimmed(column)}), '{WHITESPACE_PATTERN}+')"


def to_title_case(column: str) -> str:
    capitalized = (
        f"array_to_string([upper(w[1]) || w[2:] FOR w IN {words(column)}], ' ')"
    )
    return f"CASE WHEN {blank(column)} THEN 'Không xác định' ELSE {capitalized} END"


def alias(field: str) -> str:
    """Return SQL that looks up the canonical value for column ``field`` in the alias table, or null if unmapped."""
    alias_map = f"SELECT map(list(spelling), list(canonical)) FROM value_aliases WHERE field_name = '{field}'"
    return f"({alias_map})[lower({trimmed(field)})]"


def category(field: str) -> str:
    return f"CASE WHEN {blank(field)} THEN 'Không xác định' ELSE coalesce({alias(field)}, {trimmed(field)}) END"


def number(column: str, sql_type: str = "DOUBLE") -> str:
    text = trimmed(column)
    is_numeric = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_numeric} AND abs(try_cast({text} AS DOUBLE)) < 1e15 THEN try_cast({text} AS {sql_type}) + 0 END"


def to_exact_decimal(column: str) -> str:
    return number(column, "DECIMAL(38,8)")


def round_half_even(value: str) -> str:
    """Return SQL that rounds a decimal half-to-even to a bigint, or null on overflow."""
    floored = f"floor({value})"
    return f"try_cast(if(({value}) - {floored} = 0.5, {floored} + abs({floored} % 2), round({value})) AS BIGINT)"


def round_ratio_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that rounds a ratio of non-negative integers half-to-even using exact arithmetic."""
    dividend = f"(({numerator})::HUGEINT * {10**scale})"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    round_up = (
        f"2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor}"
    )
    return f"({dividend} // {divisor} + ({round_up})::INT) / {10**scale}"


def plain(value: str) -> str:
    """Return SQL that formats a number without an exponent or trailing zeros."""
    return rf"regexp_replace(({value})::VARCHAR::DECIMAL(38,18)::VARCHAR, '\.?0+$', '')"


def _parse_date_format(column: str, pattern: str, text: str, date_format: str) -> str:
    parsed = f"try_strptime(replace({text}, '-', '/'), '{date_format}')::DATE"
    return f"if(regexp_full_match({trimmed(column)}, '{pattern}') AND year({parsed}) BETWEEN 1678 AND 2261, {parsed}, NULL)"


def date(column: str, table: str, infer: bool = True) -> str:
    """Return SQL that parses a date column of the raw ``table``. ``infer=False`` disables the month-first fallback."""
    text = trimmed(column)
    part_pattern = r"\d\d" if table in ("store_sales", "employees") else r"\d\d?"
    full_year_pattern = rf"{part_pattern}[/-]{part_pattern}[/-]\d{{4}}"
    candidates = [
        _parse_date_format(column, r"\d{4}-\d\d-\d\d", text, "%Y/%m/%d"),
        _parse_date_format(column, full_year_pattern, text, "%d/%m/%Y"),
    ]
    if infer and table not in ("inventory", "purchase_orders", "stock_movements"):
        candidates.append(
            _parse_date_format(column, full_year_pattern, text, "%m/%d/%Y")
        )
    if table != "employees":
        separator = "/" if table == "store_sales" else "[/-]"
        with_century = f"{text}[:-3] || if(right({text}, 2) > '50', '19', '20') || right({text}, 2)"
        candidates.append(
            _parse_date_format(
                column,
                rf"{part_pattern}{separator}{part_pattern}{separator}\d\d",
                with_century,
                "%d/%m/%Y",
            )
        )
    return f"coalesce({', '.join(candidates)})"


def date_action(raw_column: str, clean_column: str, table: str) -> str:
    return f"""CASE WHEN {clean_column} IS NOT NULL AND {date(raw_column, table, infer=False)} IS NULL THEN 'DATE_FORMAT_INFERRED'
                    WHEN {clean_column}::VARCHAR <> {raw_column} THEN 'DATE_NORMALIZED' END"""


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
