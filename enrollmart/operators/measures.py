"""The projected loss of a dropout, a money measure of the enrollment fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import money


def projected_loss_double(
    fee: str, semester: str, dropped, horizon: int, rate: tuple[int, int]
):
    """Cent-rounded projected loss as a double expression."""
    return money.round_cents(money.projected_loss(F.col(fee), F.col(semester), dropped, horizon, rate))


def projected_loss(
    df: DataFrame,
    fee: str,
    semester: str,
    dropout_date: str,
    no_dropout,
    horizon: int,
    rate: tuple[int, int],
    out: str = "dropout_loss",
) -> DataFrame:
    """Revenue projected lost to a dropout: remaining terms up to ``horizon``, compounding at ``rate``.

    Zero when ``dropout_date`` equals ``no_dropout``.  Rounded to cents and
    stored as decimal(12,2).
    """
    dropped = F.col(dropout_date) != F.lit(no_dropout)
    value = projected_loss_double(fee, semester, dropped, horizon, rate)
    return df.withColumn(out, money.to_money(value))
