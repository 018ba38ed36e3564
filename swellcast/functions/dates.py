"""SQL date expressions that do not depend on the session time zone."""

# The ordinal of 1970-01-01, where 0001-01-01 is day 1.
EPOCH_ORDINAL = 719163
SECONDS_PER_DAY = 86_400


def date_ordinal(date: str) -> str:
    """Return the ordinal of a date, where 0001-01-01 is day 1."""
    return f"unix_date({date}) + {EPOCH_ORDINAL}"


def calendar_fields(date: str) -> dict[str, str]:
    """Return weekday (Monday is 0), ISO week, month and calendar year, keyed by column name."""
    return {
        "day_of_week": f"weekday({date})",
        "week_of_year": f"weekofyear({date})",
        "month": f"month({date})",
        "year": f"year({date})",
    }


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def week_start(date: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({date}, weekday({date}))"
