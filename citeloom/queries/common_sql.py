"""DuckDB SQL expression builders shared by the reference queries."""

from citeloom.schemas import Table


def extract_id(url: str) -> str:
    return f"nullif(regexp_extract({url}, '[^/]*$'), '')"


def strip_whitespace(text: str) -> str:
    whitespace = r"[\p{Z}\t-\r\x{85}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+')"


def too_long(table: Table) -> str:
    return " OR ".join(
        f"length({name}) > {limit}" for name, limit in table.length_limits.items()
    )


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def total(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::BIGINT"


def exact_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for a ratio rounded half away from zero, using integer arithmetic."""
    scale = 10**decimals
    scaled_ratio = f"(2 * {scale} * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"(sign({numerator}) * ({scaled_ratio}))::DOUBLE / {scale}"


def exact_mean(expr: str) -> str:
    return exact_ratio(f"sum({expr})", f"count({expr})", 2)


def exact_percentage(condition: str) -> str:
    return exact_ratio(f"100 * {count_if(condition)}", "count(*)", 1)


def chart_percentage(condition: str) -> str:
    return f"round_even({count_if(condition)} / count(*) * 100 * 10, 0) / 10"


def place(order_by: str, partition_by: str = "") -> str:
    return f"row_number() OVER ({partition_by and 'PARTITION BY ' + partition_by} ORDER BY {order_by})::INT"
