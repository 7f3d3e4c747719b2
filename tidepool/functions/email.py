"""Reusable SQL functions over email addresses.

Both functions are SQL UDFs (``CREATE FUNCTION ... RETURN``): Spark inlines their
body into the calling plan, so they cost the same as writing the expression out.
``get`` is used instead of ``[1]`` so an address without ``@`` gives null rather
than an out-of-bounds error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Labels by domain suffix, checked in this order; the fallback keeps its original spelling.
SITE_TYPE_LABELS = [
    (".com", "Commercial business"),
    (".org", "Non-profits organization"),
    (".edu", "Educational institution"),
]
SITE_TYPE_FALLBACK = "Unknow extenstion for domain: "

EMAIL_DOMAIN_EXPR = "get(split(email, '@'), 1)"


def url_function_sql(name: str = "get_url") -> str:
    """DDL of the SQL function turning an email into ``https://www.<domain>``."""
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(email STRING) RETURNS STRING "
        f"RETURN concat('https://www.', {EMAIL_DOMAIN_EXPR})"
    )


def site_type_function_sql(name: str = "site_type") -> str:
    """DDL of the SQL function labelling an email's domain by its suffix."""
    branches = " ".join(
        f"WHEN endswith(email, '{suffix}') THEN '{label}'" for suffix, label in SITE_TYPE_LABELS
    )
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(email STRING) RETURNS STRING "
        f"RETURN CASE {branches} ELSE concat('{SITE_TYPE_FALLBACK}', {EMAIL_DOMAIN_EXPR}) END"
    )


def register_email_functions(spark: SparkSession) -> None:
    """Register ``get_url`` and ``site_type`` in the session."""
    spark.sql(url_function_sql())
    spark.sql(site_type_function_sql())


def email_domain(email: Column | str) -> Column:
    """Text after the first ``@`` up to the next ``@`` or the end; null without ``@``."""
    c = F.col(email) if isinstance(email, str) else email
    return F.get(F.split(c, "@"), 1)
