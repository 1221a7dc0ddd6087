"""Money text such as ``$1,234.50`` parsed into decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After '$' and ',' are removed and the text is trimmed, a money value is an
# optional minus sign, one to eight integer digits and an optional fraction.
MONEY_PATTERN = r"^-?[0-9]{1,8}(\.[0-9]+)?\z"


def _cleaned(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.translate(c, "$,", ""))


def money_text_is_valid(col: Column | str) -> Column:
    """True when the text parses to a value; NULL text gives false."""
    return parse_money(col).isNotNull()


def parse_money(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Money text to ``decimal(precision, scale)``, rounded half away from zero; NULL when invalid.

    ``($5.00)``, ``n/a``, a bare ``$`` and NULL give NULL; ``-$5.00`` gives -5.00.
    """
    cleaned = _cleaned(col)
    return F.when(cleaned.rlike(MONEY_PATTERN), cleaned.try_cast(f"decimal({precision},{scale})"))
