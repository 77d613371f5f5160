"""Summary reports that jobs write to the `rinkside` logger."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

log = logging.getLogger("rinkside")

DECIMALS = 4
MAX_ROWS = 1000


def log_summary(
    title: str, summary_df: DataFrame, order_by: Sequence[str] = ()
) -> None:
    """Log a summary, rounded to four decimals and truncated to `MAX_ROWS` rows."""
    limited_df = (summary_df.orderBy(*order_by) if order_by else summary_df).limit(
        MAX_ROWS + 1
    )
    pdf = limited_df.toArrow().to_pandas().round(DECIMALS)
    text = "(no rows)" if pdf.empty else pdf.head(MAX_ROWS).to_string(index=False)
    log.info("%s\n%s%s", title, text, "\n(and more rows)" * (len(pdf) > MAX_ROWS))
