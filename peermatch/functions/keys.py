"""Id normalization and the salted row key ``salt_tenant_test_user_otheruser`` of a published pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peermatch.rules import DEFAULT_RULES, Rules

KEY_SEPARATOR = "_"
SALT_WIDTH = 3
UNNAMED_TEST = "null"


def normalize_test_id(test_id: Column | str) -> Column:
    """Replace a null test id with `UNNAMED_TEST`, so those attempts form one test within the tenant."""
    return F.coalesce(test_id, F.lit(UNNAMED_TEST))


def pad_user_id(user_id: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Right-pad the user id to `rules.user_width`. Longer ids are not truncated."""
    return F.rpad(
        user_id, F.greatest(F.length(user_id), F.lit(rules.user_width)), rules.user_pad
    )


def is_saltable(tenant_id: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the leading characters of a tenant id are all ASCII digits, or null for a null id."""
    return F.substring(tenant_id, 1, rules.salt_digits).rlike(r"\A[0-9]+\z")


def format_salt(salt: Column) -> Column:
    """Format a salt as the zero-padded string used in row keys and directory names."""
    return F.lpad(salt.cast("string"), SALT_WIDTH, "0")


def tenant_salt(tenant_id: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the salt under which a tenant's pairs are stored, or null if the id cannot be salted."""
    leading_digits = F.substring(tenant_id, 1, rules.salt_digits).try_cast("bigint")
    return F.when(
        is_saltable(tenant_id, rules), format_salt(leading_digits % rules.salt_buckets)
    )


def parse_key_salt(row_key: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the salt prefix of a row key, or null if it has no valid salt."""
    digits = F.regexp_extract(row_key, rf"\A([0-9]{{{SALT_WIDTH}}}){KEY_SEPARATOR}", 1)
    return F.when(digits.try_cast("int") < rules.salt_buckets, digits)


def concat_key_parts(first: Column | str, *rest: Column | str) -> Column:
    """Concatenate key parts with `KEY_SEPARATOR`. The result is null if any part is null."""
    return F.concat(
        first, *(segment for part in rest for segment in (F.lit(KEY_SEPARATOR), part))
    )


def lookup_prefix(
    tenant_id: Column | str,
    test_id: Column | str,
    user_id: Column | str,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Build the row key prefix of one person's pairs from raw ids; null if the ids cannot form a valid key."""
    return concat_key_parts(
        tenant_salt(tenant_id, rules),
        tenant_id,
        normalize_test_id(test_id),
        pad_user_id(user_id, rules),
        F.lit(""),
    )
