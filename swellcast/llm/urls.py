"""Spark SQL expressions for parsing and canonicalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

from swellcast.llm.columns import null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only to track the traffic source.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w*|fbclid|gclid|msclkid|ref)(=|$)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``.

    Returns an empty string if there is no ``://``.
    """
    return lower_ascii(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if there is no ``://``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, ``www.``, default ports, duplicate and trailing slashes,
    tracking parameters and the fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(url_path(url), r"/(?=/|$)", "")
    parameters = F.filter(
        split(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))
