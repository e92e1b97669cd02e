"""Score and segment expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_rule(r="R_score", f="F_score", m="M_score") -> Column:
    """The first matching segment rule; comparisons with null do not match.

    1. VIP:       r >= 4, f >= 4 and m >= 4
    2. Loyal:     r >= 3, f >= 3 and m >= 3
    3. Potential: r >= 3 and f <= 2
    4. At-Risk:   r <= 2 and (f >= 3 or m >= 3)
    5. Lost:      anything else
    """
    r, f, m = _col(r), _col(f), _col(m)

    def t(cond):
        return F.coalesce(cond, F.lit(False))

    return (
        F.when(t((r >= 4) & (f >= 4) & (m >= 4)), F.lit("VIP"))
        .when(t((r >= 3) & (f >= 3) & (m >= 3)), F.lit("Loyal"))
        .when(t((r >= 3) & (f <= 2)), F.lit("Potential"))
        .when(t((r <= 2) & ((f >= 3) | (m >= 3))), F.lit("At-Risk"))
        .otherwise(F.lit("Lost"))
    )
