"""Content-based transaction IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, md5

# Columns that identify a transaction, in hash input order.
IDENTITY_COLUMNS = (
    "step",
    "event_type",
    "amount",
    "entity_orig",
    "entity_dest",
    "oldbalance_orig",
    "newbalance_orig",
    "oldbalance_dest",
    "newbalance_dest",
)
MONEY_COLUMNS = (
    "amount",
    "oldbalance_orig",
    "newbalance_orig",
    "oldbalance_dest",
    "newbalance_dest",
)

# Fast path: whole-cent amounts, the common case, are formatted from an integer. Other doubles in
# [0.001, 10^7) already cast to plain decimals. The rest would use scientific notation, so take the
# fewest significant digits that round-trip to the same double and pad them with zeros.
_PLAIN_DECIMAL_SQL = """
CASE
  WHEN {x} > 0 AND {x} < 1e13D AND rint({x} * 100) / 100 = {x}
    THEN concat(string(bigint({x})), {cents}[int(bigint(rint({x} * 100)) % 100)])
  WHEN {x} IS NULL OR {x} = 0 OR (abs({x}) >= 1e-3D AND abs({x}) < 1e7D) OR isnan({x} - {x})
    THEN string({x})
  ELSE concat(if({x} < 0, '-', ''), reduce(
    array(format_string('%.15e', abs({x})), format_string('%.14e', abs({x}))),
    format_string('%.16e', abs({x})),
    (longer, shorter) -> if(double(shorter) = abs({x}), shorter, longer),
    shortest -> transform(
      array(struct(trim(TRAILING '0' FROM replace(substring_index(shortest, 'e', 1), '.')) AS digits,
                   int(substring_index(shortest, 'e', -1)) + 1 AS whole)),
      n -> CASE
        WHEN n.whole <= 0 THEN concat('0.', repeat('0', -n.whole), n.digits)
        WHEN n.whole >= length(n.digits) THEN concat(rpad(n.digits, n.whole, '0'), '.0')
        ELSE concat(left(n.digits, n.whole), '.', substring(n.digits, n.whole + 1))
      END)[0]))
END
"""
_CENT_SUFFIXES = ",".join(f"{cents / 100}"[1:] for cents in range(100))


def format_plain_decimal(column: str) -> Column:
    """Format a double column as its shortest decimal string, with no exponent and at least one decimal place."""
    return expr(
        _PLAIN_DECIMAL_SQL.format(
            x=f"`{column}`", cents=f"split('{_CENT_SUFFIXES}', ',')"
        )
    )


def concat_identity_fields() -> Column:
    """Concatenate the identity columns with ``|``, skipping nulls."""
    fields = [
        format_plain_decimal(name) if name in MONEY_COLUMNS else col(name)
        for name in IDENTITY_COLUMNS
    ]
    return concat_ws("|", *fields)


def event_fingerprint() -> Column:
    """Return the MD5 hash of the identity columns. Labels are excluded, so relabelled duplicates share an ID."""
    return md5(concat_identity_fields())
