"""Expected cash flows and losses of the open portfolio."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions import months_apart
from loanlake.operators.metrics import charge_off_chances, is_open, money_sum, recovery_rate


def principal_runoff(silver: DataFrame, snapshot: date) -> DataFrame:
    """Principal and interest falling due in each month after ``snapshot`` if every loan pays to schedule.

    Open loans repay in equal monthly payments over the months left of their term, one at
    least.  Loans without rate, term or issue month form one row without ``due_month``.

    A schedule is proportional to its balance, so loans are first summed by rate and months
    left; only these few sums are spread over the months, never single loans.
    """
    known = F.col("int_rate").isNotNull() & F.col("term_months").isNotNull() & F.col("issue_d_parsed").isNotNull()
    left = F.col("term_months") - months_apart("issue_d_parsed", F.lit(snapshot))
    left = F.greatest(F.least(left, F.col("term_months")), F.lit(1))
    rate = F.greatest(F.col("int_rate"), F.lit(0.0)) / 1200
    alike = (
        silver.where(is_open())
        .groupBy(F.when(known, left).alias("n"), F.when(known, rate).alias("rate"))
        .agg(F.count("*").alias("loans"), money_sum("out_prncp").cast("double").alias("balance"))
    )
    paying = alike.where("n is not null").select("*", F.explode(F.sequence(F.lit(1), "n")).alias("k"))

    def remaining(payments: Column) -> Column:
        """The share of the balance still owed when so many payments are left."""
        growth = F.log1p("rate")
        annuity = F.expm1(-growth * payments) / F.expm1(-growth * F.col("n"))
        return F.when(F.col("rate") > 0, annuity).otherwise(payments / F.col("n"))

    before, after = (F.col("balance") * remaining(F.col("n") - F.col("k") + i) for i in (1, 0))
    due = paying.select(
        F.add_months(F.lit(snapshot), F.col("k")).alias("due_month"),
        "loans",
        before.alias("opening_balance"),
        (before - after).alias("principal"),
        (before * F.col("rate")).alias("interest"),
    )
    unknown = alike.where("n is null").select(
        F.lit(None).cast("date").alias("due_month"), "loans", F.col("balance").alias("opening_balance"), F.col("balance").alias("principal"), F.lit(None).cast("double").alias("interest")
    )
    sums = [F.sum(c).alias(c) for c in ("loans", "opening_balance", "principal", "interest")]
    return due.union(unknown).groupBy("due_month").agg(*sums)


def loss_provision(silver: DataFrame, rates: DataFrame, months: int = 12) -> DataFrame:
    """The loss to expect from open loans within ``months``, per grade and delinquency bucket.

    ``rates`` are observed roll rates.  The loss is open principal times the chance that a
    balance in the bucket ends up charged off times the share that is not recovered: the
    grade's, or that of all loans where the grade has none.
    """
    folded = silver.where(is_open()).groupBy("grade", "delinquency_bucket").agg(
        F.count("*").alias("open_loans"), money_sum("out_prncp").cast("double").alias("open_principal")
    )
    recovered = recovery_rate(silver).select("scope", F.col("grade").alias("of"), "recovery_rate")
    own = recovered.where("scope = 'grade'").select("of", F.col("recovery_rate").alias("own"))
    overall = recovered.where("scope = 'total'").agg(F.first("recovery_rate").alias("overall"))
    severity = (1 - F.coalesce("own", "overall")).alias("loss_severity")
    chance = F.coalesce("chance", F.lit(0.0)).alias("charge_off_probability")
    # Both sides of every join hold a row per grade and bucket at most; ``overall`` is one row.
    joined = folded.join(own, F.col("grade").eqNullSafe(F.col("of")), "left").join(F.broadcast(overall), F.lit(True), "left")
    found = joined.join(charge_off_chances(rates, months), "delinquency_bucket", "left").select(
        "grade", "delinquency_bucket", "open_loans", "open_principal", chance, severity
    )
    return found.withColumn("expected_loss", F.col("open_principal") * F.col("charge_off_probability") * F.col("loss_severity"))
