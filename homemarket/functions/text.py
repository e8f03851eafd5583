"""Name and address normalization, and row fingerprinting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homemarket.functions.logic import Expression, as_column


def squeeze_spaces(text: Expression) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    trimmed = F.trim(as_column(text))
    return F.when(
        trimmed.contains("  "), F.regexp_replace(trimmed, " +", " ")
    ).otherwise(trimmed)


def repair_encoding(text: Expression) -> Column:
    """Fix mojibake caused by decoding UTF-8 as Latin-1 once. Other text is returned unchanged."""
    text = as_column(text)
    repaired = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(~text.rlike(r"[^\x00-\xFF]"), repaired), text)


def home_key(
    postal_code: Expression = "postal_code", address: Expression = "unparsed_address"
) -> Column:
    """Build a struct key for a home, normalizing address case and spacing. Returns null if either part is missing."""
    postal_code = as_column(postal_code)
    address = as_column(address)
    is_complete = postal_code.isNotNull() & (F.trim(address) != "")
    return F.when(
        is_complete,
        F.struct(
            postal_code.alias("postal_code"),
            F.lower(squeeze_spaces(address)).alias("address"),
        ),
    )


def fingerprint(*exprs: str) -> dict[str, Column]:
    """Return a 128-bit hash of SQL expressions as two columns, for use as a compact grouping or join key.

    Spark's hash skips nulls, so each value is preceded by a null indicator.
    """
    hash_args = ", ".join(f"{expr} IS NULL, {expr}" for expr in exprs)
    return {
        f"fingerprint_{half}": F.expr(f"xxhash64('{half}', {hash_args})")
        for half in ("high", "low")
    }
