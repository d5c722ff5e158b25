"""What the loans themselves say about risk: default curves, score bands, returns and settlements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions import months_apart
from loanlake.operators.metrics import is_bad, is_charged_off, money, money_sum, ratio

#: Score features and whether the bad rate rises with their value.
FEATURES = {"fico_range_low": False, "dti": True}


def default_survival(silver: DataFrame) -> DataFrame:
    """Share of each grade's loans that survive each month on book without default.

    A loan counts only while it is observed, from its issue month to its last payment;
    repaid and still open loans leave without default, so they don't flatter the curve.
    Loans are folded to one row per grade and month before any window.
    """
    months = F.greatest(F.coalesce(months_apart("issue_d_parsed", "last_pymnt_d_parsed"), F.lit(0)), F.lit(0))
    ended = (
        silver.where("issue_d_parsed is not null")
        .groupBy("grade", months.alias("months_on_book"))
        .agg(F.count_if(is_bad()).alias("defaults"), F.count_if(~is_bad()).alias("exits"))
    )
    nothing = F.lit(0).cast("long")
    every_month = ended.groupBy("grade").agg(F.max("months_on_book").alias("last")).select(
        "grade", F.explode(F.sequence(F.lit(0), "last")).alias("months_on_book"), nothing.alias("defaults"), nothing.alias("exits")
    )
    monthly = ended.union(every_month).groupBy("grade", "months_on_book").agg(F.sum("defaults").alias("defaults"), F.sum("exits").alias("exits"))
    in_order = Window.partitionBy("grade").orderBy("months_on_book")
    still_there = in_order.rowsBetween(0, Window.unboundedFollowing)
    at_risk = monthly.withColumn("at_risk", F.sum(F.col("defaults") + F.col("exits")).over(still_there))
    survived = F.product(1 - F.col("defaults") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("grade", "months_on_book", "at_risk", "defaults", "exits", survived.alias("survival"))


def learned_risk_bands(silver: DataFrame, features: dict[str, bool] | None = None, n_cells: int = 50) -> DataFrame:
    """Bands of each score feature with steadily rising or falling bad rates, found from the loans.

    ``features`` maps a column to whether its bad rate rises.  Values fall into at most
    ``n_cells`` cells of equal weight.  The least-squares monotone fit over them gives a cell
    the highest of the lowest mean rates of the runs of cells around it; neighbours with
    equal fitted rates form a band.  Null values are a row of their own.

    Loans are folded to one row per distinct value first, then to ``n_cells`` rows a feature.
    """
    features = features or FEATURES
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"), is_bad().alias("bad")) for f in features]))
    folded = silver.select(values).groupBy("feature", "value").agg(F.count("*").alias("loans"), F.count_if("bad").alias("bad_loans"))
    per_feature = Window.partitionBy("feature")
    up_to = F.sum("loans").over(per_feature.orderBy("value"))
    of_all = F.sum("loans").over(per_feature)
    placed = folded.where("value is not null").select("*", up_to.alias("up_to"), of_all.alias("of_all"))
    cell = F.expr(f"({n_cells} * up_to + of_all - 1) div of_all").alias("cell")
    sums = [F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.sum("loans").alias("loans"), F.sum("bad_loans").alias("bad_loans")]
    cells = placed.groupBy("feature", cell).agg(*sums)
    rising = F.col("feature").isin([f for f, rises in features.items() if rises])
    hits = F.when(rising, F.col("bad_loans")).otherwise(F.col("loans") - F.col("bad_loans"))
    running = per_feature.orderBy("cell")
    ends = cells.select("feature", "cell", "loans", hits.alias("hits"), F.sum("loans").over(running).alias("all_loans"), F.sum(hits).over(running).alias("all_hits"))
    starts = ends.select(
        "feature", F.col("cell").alias("first"), (F.col("all_loans") - F.col("loans")).alias("loans_before"), (F.col("all_hits") - F.col("hits")).alias("hits_before")
    )
    mean = (F.col("all_hits") - F.col("hits_before")) / (F.col("all_loans") - F.col("loans_before"))
    runs = starts.join(ends, "feature").where("cell >= first").select("feature", "first", "cell", mean.alias("mean"))
    beyond = Window.partitionBy("feature", "first").orderBy("cell").rowsBetween(0, Window.unboundedFollowing)
    fitted = runs.withColumn("mean", F.min("mean").over(beyond)).groupBy("feature", "cell").agg(F.max("mean").alias("fitted"))
    merged = [F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.sum("loans").alias("loans"), F.sum("bad_loans").alias("bad_loans")]
    bands = cells.join(fitted, ["feature", "cell"]).groupBy("feature", "fitted").agg(*merged)
    numbered = bands.withColumn("band_no", F.row_number().over(per_feature.orderBy("min_value")))
    unknown = folded.where("value is null").withColumns({"band_no": F.lit(None).cast("int"), "min_value": F.col("value"), "max_value": F.col("value")})
    columns = ["feature", "band_no", "min_value", "max_value", "loans", "bad_loans"]
    return numbered.select(*columns).union(unknown.select(*columns)).withColumn("bad_rate", ratio("bad_loans", "loans"))


def vintage_return(silver: DataFrame) -> DataFrame:
    """Yearly return of each grade and issue year on the money lent.

    Payments are spread evenly over the months from issue to the last payment, when what is
    still open counts as paid too.  Loans with the same number of months are summed first;
    the monthly rate is then found by halving an interval, per group over these few sums.
    """
    months = F.greatest(F.coalesce(months_apart("issue_d_parsed", "last_pymnt_d_parsed"), F.lit(1)), F.lit(1))
    lent = silver.where("issue_d_parsed is not null and funded_amnt > 0 and total_pymnt >= 0 and out_prncp >= 0")
    group = ["grade", "issue_year"]
    alike = lent.groupBy("grade", F.year("issue_d_parsed").alias("issue_year"), months.cast("double").alias("m")).agg(
        F.count("*").alias("loans"), *[money_sum(c).alias(c) for c in ("funded_amnt", "total_pymnt", "out_prncp")]
    )
    flow = F.struct("m", F.col("total_pymnt").cast("double").alias("paid"), F.col("out_prncp").cast("double").alias("open"))
    folded = alike.groupBy(*group).agg(
        F.sum("loans").alias("loans"),
        F.sum("funded_amnt").cast("double").alias("funded"),
        F.sum("total_pymnt").cast("double").alias("received"),
        F.sum("out_prncp").cast("double").alias("outstanding"),
        F.array_sort(F.collect_list(flow)).alias("flows"),
    )

    def worth(x: Column) -> Column:
        """Value at issue of all receipts, with a month's delay worth a factor of exp(x)."""

        def of(f: Column) -> Column:
            months_paid = F.when(x == 0, f["m"]).otherwise(F.exp(x) * F.expm1(f["m"] * x) / F.expm1(x))
            return f["paid"] / f["m"] * months_paid + f["open"] * F.exp(f["m"] * x)

        return F.aggregate("flows", F.lit(0.0), lambda total, f: total + F.when(f["paid"] + f["open"] > 0, of(f)).otherwise(F.lit(0.0)))

    def halved(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        enough = worth(middle) >= F.col("funded")
        return F.struct(F.when(enough, ends["low"]).otherwise(middle).alias("low"), F.when(enough, middle).otherwise(ends["high"]).alias("high"))

    widest = F.struct(F.lit(-64.0).alias("low"), F.lit(64.0).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(64)), widest, halved)
    annual = F.when(F.col("received") + F.col("outstanding") > 0, F.expm1(-12 * found["high"]))
    return folded.select(*group, "loans", "funded", "received", "outstanding", annual.alias("annual_return"))


def settlement_uplift(silver: DataFrame) -> DataFrame:
    """Recoveries on settled charged-off loans against those on unsettled loans of the same grade and issue year.

    ``silver`` also carries ``settlement_status`` as delivered.  Loans are folded by status,
    grade and year first, so peers are compared as sums, never loan by loan.
    """
    lost = silver.where(is_charged_off() & F.col("funded_amnt").isNotNull() & F.col("total_rec_prncp").isNotNull() & F.col("recoveries").isNotNull())
    folded = lost.groupBy("settlement_status", "grade", F.year("issue_d_parsed").alias("issue_year")).agg(
        F.count("*").alias("loans"), F.sum(money("funded_amnt") - money("total_rec_prncp")).alias("exposure"), money_sum("recoveries").alias("recoveries")
    )
    peers = Window.partitionBy("grade", "issue_year")
    unsettled = F.col("settlement_status").isNull()
    sums = {f"peer_{c}": F.sum(F.when(unsettled, F.col(c))).over(peers) for c in ("exposure", "recoveries")}
    settled = folded.withColumns(sums).where(~unsettled)
    matched = F.coalesce(F.col("peer_exposure") > 0, F.lit(False))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(matched, amount)), F.lit(0))

    expected = F.col("exposure").cast("double") * ratio("peer_recoveries", "peer_exposure")
    compared = settled.groupBy("settlement_status").agg(
        F.sum("loans").alias("settled_loans"),
        total(F.col("loans")).cast("long").alias("matched_loans"),
        total(F.col("exposure")).cast("double").alias("exposure"),
        total(F.col("recoveries")).cast("double").alias("recoveries"),
        total(expected).alias("peer_recoveries"),
    )
    return compared.withColumn("uplift", ratio(F.col("recoveries") - F.col("peer_recoveries"), "exposure"))
